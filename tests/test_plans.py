"""Plan properties that matter at scale: pushdown, pruning, partial aggregation, no Python in hot paths."""

import contextlib
import io

import pytest

from epipanel.plans import places, quality
from epipanel.sources.tables import read_panel


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_resolution_combines_copies_before_the_shuffle(spark, sf0001):
    text = _plan(quality.panel_dedup(read_panel(spark, sf0001)))
    # The tree prints top-down: the per-task limit appears below (after) the exchange.
    exchange = text.index("Exchange hashpartitioning")
    assert "WindowGroupLimit" in text[exchange:] and "Partial" in text[exchange:]


def test_top_k_limits_before_the_shuffle(spark, sf0001):
    df = places.top_municipalities_incidence(read_panel(spark, sf0001))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("build", [ places.municipal_latest,
                                   quality.conflicting_reports, places.moving_average_7d])
def test_no_python_in_relational_queries(spark, sf0001, build):
    plan = _plan(build(read_panel(spark, sf0001)))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_resolution_ignores_copies_and_partitioning(spark, sf0001):
    panel = read_panel(spark, sf0001)
    once = quality.panel_dedup(panel)
    twice = quality.panel_dedup(panel.unionByName(panel).repartition(7))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    latest = places.municipal_latest(panel)
    again = places.municipal_latest(panel.unionByName(panel.sample(0.3, seed=5)).repartition(5))
    assert latest.exceptAll(again).count() == 0 and again.exceptAll(latest).count() == 0
