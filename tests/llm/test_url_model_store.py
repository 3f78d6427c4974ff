"""Tests for saving and loading a URL model for later crawls. All hosts are synthetic."""

import pytest

from tallyhouse.llm.boosting import BoostingSettings
from tallyhouse.llm.url_filter import (
    UrlSettings,
    fit_url_model,
    classify_urls,
    load_url_model,
    save_url_model,
)
from tests.support import rows

FAST_SETTINGS = UrlSettings(boosting=BoostingSettings(n_trees=2))


@pytest.fixture(scope="module")
def labelled(spark):
    host = "concat('http://site', id, if(id % 3 = 0, '.invalid', '.example'))"
    return spark.range(300).selectExpr(
        f"{host} || '/a.html' AS url", "int(id % 3 = 0) AS blocked"
    )


def test_loaded_model_reads_saved_files_and_gives_identical_scores(
    spark, labelled, tmp_path
):
    model = fit_url_model(labelled, FAST_SETTINGS)
    save_url_model(spark, model, str(tmp_path))
    loaded = load_url_model(spark, str(tmp_path))
    assert loaded.trees == model.trees and len(model.trees.trees) == 2
    files = [
        file
        for table in loaded.suffix_statistics.values()
        for file in table.inputFiles()
    ]
    assert files and all(str(tmp_path) in file for file in files)
    before, after = (
        sorted(rows(classify_urls(labelled, m, {}))) for m in (model, loaded)
    )
    assert before == after and {row[-1] for row in after} == {"allow", "block"}


def test_load_rejects_empty_directory_but_accepts_model_fit_on_empty_data(
    spark, labelled, tmp_path
):
    with pytest.raises(FileNotFoundError):
        load_url_model(spark, str(tmp_path))
    save_url_model(
        spark, fit_url_model(labelled.limit(0), FAST_SETTINGS), str(tmp_path)
    )
    classified_df = classify_urls(labelled, load_url_model(spark, str(tmp_path)), {})
    assert rows(classified_df.select("block_score").distinct()) == [(0.5,)]
