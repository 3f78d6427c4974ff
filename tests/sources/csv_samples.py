"""Generate valid and malformed CSV test data and parse it with Python's strict CSV reader."""

import csv
import random
import re
from pathlib import Path

# Forces Spark to split even tiny files into many byte ranges, processed in several batches.
TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "24",
    "spark.sql.files.openCostInBytes": "8",
    "spark.sql.files.maxPartitionNum": "6",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}

type Reading = tuple[list[tuple[int, list[str]]], tuple[str, int] | None]


def random_csv(
    rng: random.Random, header: str, characters: str, damage: float = 0.0
) -> str:
    """Generate CSV text with mixed quoting and line endings.

    `damage` is the probability of inserting stray quotes, commas or newlines.
    """

    def generate_field() -> str:
        text = "".join(rng.choices(characters, k=rng.choice([0, 1, 2, 3, 5, 40])))
        needs_quotes = re.search('^"|[,\r\n]', text) or rng.random() < 0.3
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    records = [
        ",".join(generate_field() for _ in header.split(","))
        for _ in range(rng.randint(0, 8))
    ]
    body = "".join(
        record + rng.choice(["\n", "\r\n", "\n\n", "\n\r\n"]) for record in records
    )
    while rng.random() < damage:
        offset = rng.randint(0, len(body))
        body = body[:offset] + rng.choice(['"', ',"', '"\n', ",", "\n"]) + body[offset:]
    return f"{header}\n{body.removesuffix('\n') if rng.random() < 0.3 else body}"


def swap_separator(content: str, separator: str) -> str:
    """Return `content` with commas and `separator` swapped."""
    return content.translate({ord(","): separator, ord(separator): ","})


def parse_strict(content: str, separator: str = ",") -> Reading:
    """Parse CSV text into (records, error), skipping the header.

    Each record is (start line, fields). On failure, records is empty and error is (reason, line).
    """
    records, parse_error = parse_until_error(content, separator)
    return [] if parse_error else records, parse_error


def parse_until_error(content: str, separator: str = ",") -> Reading:
    """Parse like `parse_strict`, but keep the records read before the first error."""
    lines = re.findall(".*\n|.+", content)
    reader = csv.reader(lines, delimiter=separator, strict=True)
    records = []
    start_line = 1
    try:
        for fields in reader:
            records += [(start_line, fields)] if fields else []
            start_line = reader.line_num + 1
    except csv.Error as error:
        reasons = {
            "end of data": "unclosed_quote",
            "after": "stray_quote",
            "new-line": "bare_return",
        }
        return records[1:], (
            next(
                reasons[substring] for substring in reasons if substring in str(error)
            ),
            start_line,
        )
    return records[1:], None


def write_files(directory: Path, contents: dict[str, str | bytes]) -> str:
    """Write each file verbatim and return the directory path."""
    directory.mkdir(exist_ok=True)
    for name, content in contents.items():
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)
