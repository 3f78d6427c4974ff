"""Synthetic application and upload records for tests."""

import math
from collections.abc import Sequence
from datetime import datetime
from random import Random

from tallyhouse.sources.schemas import CREDIT_FEATURES

UPLOADED_AT = datetime(2023, 5, 1, 9, 30)


def make_application_records(count: int = 400) -> list[dict]:
    """Generate applications with some missing values. High bureau estimates are mostly "Good"."""
    rng = Random(7)
    records = []
    for application_id in range(count):
        estimate = rng.uniform(40, 95)
        values = [*map(float, range(12)), None, math.nan, -7.0, -9.0]
        records.append(
            {name: rng.choice(values) for name in CREDIT_FEATURES}
            | {
                "application_id": application_id,
                "external_risk_estimate": estimate,
                "risk_performance": (
                    "Good" if estimate + rng.gauss(0, 8) > 68 else "Bad"
                ),
            }
        )
    return records


def make_upload_record(
    upload_id: int, *estimates: object, header: Sequence[str] = CREDIT_FEATURES
) -> dict:
    """Build an upload with one applicant per bureau estimate and all other fields set to 1."""
    csv_lines = [
        ",".join(
            str(estimate) if name == "external_risk_estimate" else "1"
            for name in header
        )
        for estimate in estimates
    ]
    return {
        "upload_id": upload_id,
        "uploaded_at": UPLOADED_AT,
        "file_name": f"{upload_id}.csv",
        "csv_text": "\n".join([",".join(header), *csv_lines]),
    }
