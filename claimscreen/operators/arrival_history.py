"""History counts as they were known when each submission arrived.

For a submission ``r`` of claim ``c`` with service day ``d`` received at
``t``, count the distinct other claims of the same key (patient-provider
pair, or provider) that have at least one submission received at or before
``t`` whose service day lies in [d - W, d - 1].  Later submissions are
ignored, so the answer is what a screener saw on arrival, with no look-ahead.

The work is split by (key, block of W days): a submission's window spans
its own block and the previous one, so every claim event is sent to its own
block and the next one, and each task sees at most 2W days of one key.
Inside a task the submissions are answered in arrival order against a day
histogram of the events received so far - a sweep, not a comparison of all
pairs.  A claim whose submissions carry several service days for the key
(a corrected date) is checked explicitly so that it counts once.
"""

from __future__ import annotations

import bisect
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscreen.functions.dates import service_date


def arrival_rows(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct (claim_id, received_at) submissions with all keys and a readable date, as days."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    d = service_date("date_of_service")
    return (
        raw.where(cond)
        .select("claim_id", "received_at", *keys, F.unix_date(d).alias("_day"))
        .where(F.col("_day").isNotNull())
        .dropDuplicates(["claim_id", "received_at"])
    )


def _answer(pdf: pd.DataFrame, days: int, keys: Sequence[str]) -> pd.DataFrame:
    """Answer the submissions of one task, which holds many (key, block) groups.

    Rows are swept in arrival order (events before submissions at the same
    instant, so "at or before" holds); each group keeps the sorted service
    days of the single-day claims seen so far, and a submission's count is
    two binary searches in its group's list.
    """
    pdf = pdf.sort_values(["_t", "_role"], kind="stable")
    group = pd.MultiIndex.from_frame(pdf[[*keys, "_blk"]]).factorize()[0]
    role = pdf["_role"].to_numpy()
    multi = pdf["_multi"].to_numpy()
    day = pdf["_day"].to_numpy()
    t = pdf["_t"].to_numpy()
    claim = pdf["claim_id"].to_numpy(dtype=object)
    singles: dict[int, list] = {}
    multis: dict[int, list] = {}
    out_i, out_n = [], []
    for i in range(len(pdf)):
        g = group[i]
        if role[i] == 0:
            if multi[i]:
                multis.setdefault(g, []).append((claim[i], day[i]))
            else:
                bisect.insort(singles.setdefault(g, []), day[i])
            continue
        lo, hi = day[i] - days, day[i]
        lst = singles.get(g)
        n = bisect.bisect_left(lst, hi) - bisect.bisect_left(lst, lo) if lst else 0
        if g in multis:
            n += len({c for c, d in multis[g] if lo <= d < hi and c != claim[i]})
        out_i.append(i)
        out_n.append(n)
    picked = pdf.iloc[out_i]
    return pd.DataFrame({"claim_id": picked["claim_id"].to_numpy(), "received_at": picked["received_at"].to_numpy(),
                         "prior_claims": np.asarray(out_n, dtype=np.int64)})


ANSWER_SCHEMA = T.StructType([
    T.StructField("claim_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("prior_claims", T.LongType()),
])


def prior_claims_as_received(rows: DataFrame, keys: Sequence[str], days: int,
                             queries: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """``prior_claims`` for each submission of ``queries`` (default: all ``rows``).

    ``rows`` are the submissions known so far, from ``arrival_rows``.
    """
    queries = rows if queries is None else queries
    t = F.unix_micros(F.col("received_at"))
    events = (
        rows.groupBy(*keys, "claim_id", "_day").agg(F.min(t).alias("_t"))
    )
    spread = events.groupBy(*keys, "claim_id").agg(F.count_distinct("_day").alias("_ndays"))
    events = events.join(spread, [*keys, "claim_id"]).withColumn("_multi", F.col("_ndays") > 1).drop("_ndays")
    own = F.floor(F.col("_day") / days).cast("bigint")
    ev = events.select(
        *keys, F.explode(F.array(own, own + 1)).alias("_blk"), "claim_id", "_day", "_t", "_multi",
        F.lit(None).cast("timestamp").alias("received_at"), F.lit(0).alias("_role"))
    qs = queries.select(
        *keys, own.alias("_blk"), "claim_id", "_day", t.alias("_t"), F.lit(False).alias("_multi"),
        "received_at", F.lit(1).alias("_role"))
    # Only blocks that hold a submission to answer are worth sending.
    ev = ev.join(qs.select(*keys, "_blk").distinct(), [*keys, "_blk"], "left_semi")
    # Many (key, block) groups share one task, so the Python work is per row, not per group.
    tasks = tasks or max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    both = ev.unionByName(qs).withColumn(
        "_task", F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.col("_blk")), F.lit(tasks)))
    return both.groupBy("_task").applyInPandas(lambda pdf: _answer(pdf, days, list(keys)), ANSWER_SCHEMA)


def changed_answers(known: DataFrame, fresh: DataFrame, keys: Sequence[str], days: int) -> DataFrame:
    """Submissions of ``known`` whose answer may change because ``fresh`` brings earlier ones.

    Compares each submission with the earliest new arrival of its key in its own and
    the previous block of days, so a busy key causes no pairs.
    """
    own = F.floor(F.col("_day") / days).cast("bigint")
    earliest = (fresh.select(*keys, "received_at", F.explode(F.array(own, own + 1)).alias("_blk"))
                .groupBy(*keys, "_blk").agg(F.min("received_at").alias("_earliest")))
    return (known.withColumn("_blk", own).join(earliest, [*keys, "_blk"])
            .where(F.col("received_at") >= F.col("_earliest")).select(*fresh.columns))
