"""Anomaly detection for loads that pass validation but make unusual changes to historical data.

Each key in a load is compared with history and may trigger *signals*, such as a tenfold count or a
new municipality. Each signal's baseline rate is estimated from the other loads. A signal's evidence
is the log-likelihood ratio of the load's rate against that baseline, and a load's score is its
maximum evidence. Summing would count one anomalous school once for every signal it triggers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr, struct

from rollcall.census import (
    ESCOLAS,
    FLAGS,
    IS_ACTIVE,
    KEY,
    LOCATION,
    MUNICIPALITY,
    ADMIN_TYPE,
    SCHOOL,
    SCHOOL_NAME,
    TABLES,
    YEAR,
    get_count_columns,
)
from rollcall.functions.literals import to_named_columns
from rollcall.operators.frames import union_all
from rollcall.operators.joins import salted_join
from rollcall.operators.ordering import rank_rows
from rollcall.operators.skew import find_hot_keys
from rollcall.plans.promotion import get_accepted_rows
from rollcall.plans.schools import HAS_KEY
from rollcall.session import checkpoint, map_concurrently
from rollcall.sources.dataset import Dataset
from rollcall.spec import LOAD_ID, TableSpec

# Keys in a load share a sender, so they are not independent. This correlation caps a load's
# effective sample size at 50, so even a national release cannot set the baseline on its own.
_CORRELATION_WITHIN_LOAD = 0.02
# Per signal, a normal load reaches score s with probability at most exp(-s). Across all 33 signals,
# this threshold limits the false positive rate to about one load in a thousand.
SUSPECT_SCORE_THRESHOLD = 10.4


def _aggregate_bitmask(conditions: list[str]) -> str:
    bits = " + ".join(
        f"IF({condition}, {1 << position}, 0)"
        for position, condition in enumerate(conditions)
    )
    return f"bit_or({bits})"


def _summary_and_signals(spec: TableSpec) -> tuple[dict[str, str], dict[str, str]]:
    """Return per-key aggregates and signal conditions on their ``old`` and ``new`` values."""
    if spec is ESCOLAS:
        return {
            "name": f"min(xxhash64({SCHOOL_NAME}))",
            "place": f"min({MUNICIPALITY})",
            "kind": f"min(xxhash64({ADMIN_TYPE}, {LOCATION}))",
            "active": f"bool_or({IS_ACTIVE})",
            "flags": _aggregate_bitmask([f"{flag} = 1" for flag in FLAGS]),
        }, {
            "renamed": "new.name != old.name",
            "moved": "NOT new.place <=> old.place",
            "reclassified": "new.kind != old.kind",
            "status_changed": "new.active != old.active",
            "many_flags_flipped": "bit_count(new.flags ^ old.flags) >= 3",
        }
    total_col, *stage_cols = get_count_columns(spec).values()
    return {
        "total": f"nvl(sum({total_col}), 0)",
        "n_rows": "count(*)",
        "stages": _aggregate_bitmask([f"{stage_col} > 0" for stage_col in stage_cols]),
    }, {
        "doubled": "old.total > 0 AND new.total >= 2 * old.total",
        "halved": "new.total > 0 AND old.total >= 2 * new.total",
        "emptied": "old.total > 0 AND new.total <= 0",
        "rows_multiplied": "new.n_rows >= 2 * old.n_rows",
        "stages_changed": "new.stages != old.stages",
    }


def compute_signal_rates(
    history: DataFrame, incoming: DataFrame, spec: TableSpec
) -> DataFrame:
    """Compute the number of ``keys`` tested and the trigger ``rate`` per load and ``signal``.

    A key is compared with its own history or, for a new census year, with the previous year. These
    are separate signals because year-over-year changes are normally larger than corrections.
    """
    summary_aggs, signals = _summary_and_signals(spec)
    summary_struct = struct(*to_named_columns(**summary_aggs))
    basis_expr = f"stack(2, {YEAR}, 'correction', try_add({YEAR}, 1), 'new_year') AS ({YEAR}, basis)"
    baselines = (
        history.filter(HAS_KEY)
        .groupBy(*KEY)
        .agg(summary_struct.alias("old"))
        .selectExpr(SCHOOL, "old", basis_expr)
        .groupBy(*KEY)
        .agg(*to_named_columns(basis="min(basis)", old="min_by(old, basis)"))
    )
    new_summaries = checkpoint(
        incoming.groupBy(LOAD_ID, *KEY).agg(summary_struct.alias("new"))
    )
    signal_exprs = [
        f"concat('{spec.name}.', basis, '.{name}'), {condition}"
        for name, condition in signals.items()
    ]
    signal_exprs.append(f"'{spec.name}.unknown_school', basis IS NULL")
    return (
        salted_join(
            new_summaries, baselines, KEY, "left", find_hot_keys(new_summaries, KEY)
        )
        .selectExpr(
            LOAD_ID,
            f"stack({len(signal_exprs)}, {', '.join(signal_exprs)}) AS (signal, fired)",
        )
        .filter("signal IS NOT NULL")
        .groupBy(LOAD_ID, "signal")
        .agg(*to_named_columns(keys="count(*)", rate="avg(double(fired))"))
    )


def score_suspect_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accepted loads by anomaly score, highest first.

    ``signal`` is the highest-scoring signal, reported with the number of keys tested, its rate in
    this load and its baseline rate. All four are null if no signal exceeds its baseline rate.
    """
    data = Dataset(spark, data_dir)
    accepted_rows = get_accepted_rows(data.raw_tables)
    rates = map_concurrently(
        spark,
        lambda spec: compute_signal_rates(data.silver(spec), accepted_rows[spec], spec),
        TABLES,
    )
    weight = expr(f"keys / (1 + (keys - 1) * {_CORRELATION_WITHIN_LOAD}D)")
    rates = checkpoint(union_all(rates).withColumn("weight", weight))
    total_aggs = to_named_columns(all_weight="sum(weight)", hits="sum(weight * rate)")
    # Safe to broadcast: one row for each of the 33 signals.
    signal_totals = broadcast(rates.groupBy("signal").agg(*total_aggs))

    baseline_rate = "(hits - weight * rate + 0.5D) / (all_weight - weight + 1)"
    triggered_term = "rate * ln(rate / usual_rate)"
    untriggered_term = "IF(rate < 1, (1 - rate) * ln((1 - rate) / (1 - usual_rate)), 0)"
    evidence = (
        f"IF(rate > usual_rate, weight * ({triggered_term} + {untriggered_term}), 0D)"
    )
    top_signal = "max(struct(evidence, signal, keys, rate, usual_rate)) FILTER (WHERE evidence > 0)"
    load_scores = (
        rates.join(signal_totals, "signal")
        .withColumn("usual_rate", expr(baseline_rate))
        .withColumn("evidence", expr(f"round({evidence}, 3)"))
        .groupBy(LOAD_ID)
        .agg(*to_named_columns(score="max(evidence)", strongest=top_signal))
    )
    return rank_rows(load_scores, [desc("score"), LOAD_ID], name="rank").selectExpr(
        "rank",
        LOAD_ID,
        "score",
        f"score > {SUSPECT_SCORE_THRESHOLD} AS suspect",
        "strongest.signal",
        "strongest.keys AS keys_tested",
        "round(strongest.rate, 4) AS rate",
        "round(strongest.usual_rate, 4) AS usual_rate",
    )
