"""Loading, cleaning and encoding of the passenger dataset."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.cleaning import clean_table, missing_to_null
from tallyhouse.operators.columns import cast_columns, conform_columns
from tallyhouse.operators.encoding import map_values, one_hot
from tallyhouse.sources.csv_files import infer_types, read_csv_as_strings
from tallyhouse.sources.schemas import SCHEMAS

OUTCOME = "survived"
OUTCOMES = (0, 1)
# The placeholder for a missing cabin, the numeric encoding of sex, and the ports of embarkation.
UNKNOWN_CABIN = "Unknown"
SEX_CODES = {"male": 0, "female": 1}
PORTS = ("C", "Q", "S")
PREDICTORS = ("pclass", "sex", "age", "sibsp", "parch", "fare", "emb_q", "emb_s")
# Deliberately short, since "None" or "nan" could be a real name.
MISSING_MARKERS = ("NA", "NaN", "null")


def load_passenger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a passenger CSV, infer types, set missing values to null and cast to the table schema.

    The header may be in camel case. String columns skip type inference, so ticket numbers keep
    their leading zeros even when all of them are numeric.
    """
    schema = SCHEMAS["passengers"]
    raw = read_csv_as_strings(spark, path, MISSING_MARKERS, respell=schema)
    if "full_name" not in raw.columns:
        raw = raw.withColumnRenamed("name", "full_name")
    conformed = conform_columns(raw, list(schema))
    numeric_columns = [
        name for name, data_type in schema.items() if data_type != "string"
    ]
    inferred = cast_columns(conformed, infer_types(conformed, numeric_columns))
    return cast_columns(missing_to_null(inferred), schema)


def clean_passengers(raw: DataFrame, fill_age: bool = True) -> DataFrame:
    """Impute missing ages with the median and cabins with a constant; drop rows without a port.

    Outliers are kept, since very old passengers and very high fares are plausible. Reports that
    do not use `age` can set `fill_age=False` to skip the scan that computes the median.
    """
    return clean_table(
        raw,
        medians=["age"] if fill_age else [],
        constants={"cabin": UNKNOWN_CABIN},
        required=["embarked"],
    )


def encode_passengers(cleaned: DataFrame) -> DataFrame:
    """Label-encode sex, one-hot encode the port, and select the key, outcome and `PREDICTORS`."""
    encoded = one_hot(map_values(cleaned, "sex", SEX_CODES), "embarked", "emb", PORTS)
    return encoded.toDF(*map(str.lower, encoded.columns)).select(
        "passenger_id", OUTCOME, *PREDICTORS
    )
