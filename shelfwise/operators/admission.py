"""First-come admission with duplicate keys, decided in rounds.

Candidates are processed in a total order; a candidate is turned away when
a key of it (for example an e-mail address) was already registered or was
taken by an earlier *admitted* candidate. Whether an earlier candidate was
admitted depends on its own predecessors, so the rule is sequential.

Instead of a loop over rows, each round decides every candidate whose
earlier group members are all decided: per key group, the smallest
position among admitted members and among undecided members are partial
aggregates, joined back to the candidates. The earliest undecided candidate
is always decided, and in practice nearly all are decided in the first
rounds. Each round is checkpointed to the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_dir

PENDING, ADMITTED, REJECTED = "P", "A", "R"


def admit_in_order(cands: DataFrame, id_col: str, position: str, scope: Sequence[str],
                   keys: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Decide every candidate.

    ``position`` is a unique order column. ``keys`` lists (key column,
    pre-blocked flag column, reason) in priority order: the candidate is
    rejected when its key is blocked beforehand (the flag is true) or an
    earlier admitted candidate with the same ``scope`` values has the same
    non-NULL key; the reason is the first key, in priority order, that
    matched. Returns (id_col, scope columns, admitted, reason).
    """
    checkpoint_dir(cands.sparkSession)
    scope = list(scope)
    base = cands.select(id_col, position, *scope, *[k for k, _, _ in keys], *[f for _, f, _ in keys])
    state = base.withColumn("_status", F.lit(PENDING)).withColumn("_reason", F.lit(None).cast("string"))
    state = state.checkpoint(eager=True)
    while True:
        joined = state
        matched_cols: list[tuple[Column, Column]] = []
        for i, (key, flag, _) in enumerate(keys):
            g = (state.filter(F.col(key).isNotNull()).groupBy(*scope, key).agg(
                F.min(F.when(F.col("_status") == ADMITTED, F.col(position))).alias(f"_adm{i}"),
                F.min(F.when(F.col("_status") == PENDING, F.col(position))).alias(f"_pen{i}")))
            joined = joined.join(g, [*scope, key], "left")
            yes = F.coalesce(F.col(flag), F.lit(False)) | F.coalesce(F.col(f"_adm{i}") < F.col(position), F.lit(False))
            known = yes | F.coalesce(F.col(f"_pen{i}") >= F.col(position), F.lit(True))
            matched_cols.append((yes, known))
        all_known = F.lit(True)
        reason = F.lit(None).cast("string")
        reason_known = F.lit(False)
        earlier_known = F.lit(True)
        for (yes, known), (_, _, name) in zip(matched_cols, keys):
            reason = F.when(reason.isNull() & earlier_known & yes, F.lit(name)).otherwise(reason)
            reason_known = reason_known | (earlier_known & yes)
            earlier_known = earlier_known & known & ~yes
            all_known = all_known & known
        any_yes = F.lit(False)
        for yes, _ in matched_cols:
            any_yes = any_yes | yes
        pending = F.col("_status") == PENDING
        rejected_open = (F.col("_status") == REJECTED) & F.col("_reason").isNull()
        status = (F.when(pending & any_yes, F.lit(REJECTED))
                  .when(pending & all_known, F.lit(ADMITTED))
                  .otherwise(F.col("_status")))
        new_reason = F.when((pending | rejected_open) & reason_known, reason).otherwise(F.col("_reason"))
        nxt = joined.select(id_col, position, *scope, *[k for k, _, _ in keys], *[f for _, f, _ in keys],
                            status.alias("_status"), new_reason.alias("_reason"))
        nxt = nxt.checkpoint(eager=True)
        open_rows = nxt.filter((F.col("_status") == PENDING)
                               | ((F.col("_status") == REJECTED) & F.col("_reason").isNull())).limit(1).count()
        state = nxt
        if open_rows == 0:
            break
    return state.select(id_col, *scope, (F.col("_status") == ADMITTED).alias("admitted"),
                        F.col("_reason").alias("reason"))
