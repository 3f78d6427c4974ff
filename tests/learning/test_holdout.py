"""Tests for model evaluation on a holdout set."""

import pytest

from tallyhouse.credit.applications import get_labelled_applications
from tallyhouse.learning.selection import compute_holdout_aucs
from tests.support import record_method_limits, pairwise_auc, rows


def test_holdout_scoring_applies_method_size_limit(
    spark, applications, small_model, monkeypatch
):
    test_df = get_labelled_applications(applications)
    scores, labels = zip(
        *rows(small_model.with_probability(test_df, "p").select("p", "label"))
    )
    limits = record_method_limits(spark, monkeypatch, type(test_df), "collect")
    aucs = compute_holdout_aucs({"small": small_model}, test_df, "label")
    assert limits == [8_000] and aucs == {
        "small": pytest.approx(pairwise_auc(scores, labels))
    }
