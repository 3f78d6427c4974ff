"""Tests for the codegen method size limit used during row subsampling.

Rows for all trees are sampled in one many-column stage, whose methods the JVM must JIT-compile.
"""

import pytest

from tallyhouse.learning import model as models
from tallyhouse.learning.estimators import tuned_boosting
from tallyhouse.plans.credit_training import fit_credit_model
from tallyhouse.session import short_methods
from tests.support import METHOD_LIMIT_KEY, record_method_limits, session_settings


def test_row_subsampling_applies_method_size_limit(spark, applications, monkeypatch):
    monkeypatch.setattr(models, "_MIN_ROWS_FOR_BLOCKS", 0)
    limits = record_method_limits(spark, monkeypatch, type(applications), "mapInArrow")
    fit_credit_model(applications, tuned_boosting(n_trees=1))
    assert limits == [8_000] and spark.conf.get(METHOD_LIMIT_KEY, None) is None


def test_method_size_limit_persists_until_last_overlapping_context_exits(spark):
    first_context = short_methods(spark)
    first_context.__enter__()
    with pytest.raises(KeyError), short_methods(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(METHOD_LIMIT_KEY) == "8000"
        raise KeyError
    assert spark.conf.get(METHOD_LIMIT_KEY, None) is None


def test_session_method_size_limit_is_not_overridden(spark):
    with session_settings(spark, {METHOD_LIMIT_KEY: "20000"}):
        with short_methods(spark):
            assert spark.conf.get(METHOD_LIMIT_KEY) == "20000"
        assert spark.conf.get(METHOD_LIMIT_KEY) == "20000"
