"""Change-data capture: turning change logs into current state.

Raw extracts arrive as change logs (one row per captured change) or as
repeated full or partial extracts.  The operators here reduce them to one row
per key.  "Newest per key" is computed as ``max(struct(order..., payload...))``
grouped by the key: a partial aggregation runs before the shuffle, so a key
holding a large share of the log is combined map-side instead of being sorted
in a single task, and exact repeated rows collapse for free.  Every ordering
ends with all payload columns, which makes the winner deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.operators.joins import maybe_broadcast

# Priority of change flags when several changes share one stamp: a delete wins
# over an update, an update over an insert; a NULL flag ranks lowest.
FLAG_PRIORITY = {"D": 3, "U": 2, "I": 1}


def flag_rank(flag: str | Column = "operation_flag") -> Column:
    c = F.col(flag) if isinstance(flag, str) else flag
    expr = F.lit(0)
    for code, rank in sorted(FLAG_PRIORITY.items(), key=lambda kv: kv[1]):
        expr = F.when(c == code, F.lit(rank)).otherwise(expr)
    return expr


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the greatest row by ``order``, then by every other column.

    NULL key parts form groups of their own.  In the ordering NULL is the
    smallest value.  Output columns are those of ``df``, in order.
    """
    payload = [c for c in df.columns if c not in keys]
    ranked = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                      *[F.col(c) for c in payload])
    best = df.groupBy(*keys).agg(F.max(ranked).alias("__w"))
    return best.select(*keys, *[F.col(f"__w.{c}").alias(c) for c in payload]).select(*df.columns)


def current_state(log: DataFrame, keys: list[str], stamp: str = "recordstamp",
                  flag: str = "operation_flag", deleted: str = "is_deleted",
                  keep_tombstones: bool = False) -> DataFrame:
    """Current state of a change log.

    Rows with a NULL key part are dropped.  Per key the newest ``stamp`` wins;
    on a tied stamp ``D`` beats ``U`` beats ``I`` beats a NULL flag.  A NULL
    flag is an upsert.  A winner flagged ``D`` or with ``deleted`` true removes
    the key, unless ``keep_tombstones``: then the key stays with a boolean
    ``deleted`` column.  The flag and deleted columns are not output.
    """
    clean = log
    for k in keys:
        clean = clean.where(F.col(k).isNotNull())
    winners = latest_per_key(clean, keys, [F.col(stamp), flag_rank(flag)])
    gone = (F.col(flag) == "D") | F.coalesce(F.col(deleted), F.lit(False))
    out_cols = [c for c in log.columns if c not in (flag, deleted)]
    if keep_tombstones:
        return winners.select(*out_cols, F.coalesce(gone, F.lit(False)).alias("deleted"))
    return winners.where(~F.coalesce(gone, F.lit(False))).select(*out_cols)


def merge_changes(target: DataFrame, log: DataFrame, keys: list[str],
                  stamp: str = "recordstamp", flag: str = "operation_flag",
                  deleted: str = "is_deleted") -> DataFrame:
    """Apply a change log onto a current-state table.

    The increment is the log rows at or after the target's newest stamp (rows
    tied with it are read again).  It is reduced exactly like
    :func:`current_state`; a winning delete removes a matched key, any other
    winner inserts or replaces the whole row.  The target is never shuffled
    when the increment's key set is small: its keys are broadcast to an anti
    join and the surviving winners are appended.
    """
    high = target.agg(F.max(stamp)).first()[0]
    increment = log if high is None else log.where(F.col(stamp) >= F.lit(high))
    winners = current_state(increment, keys, stamp, flag, deleted, keep_tombstones=True)
    touched = maybe_broadcast(winners.select(*keys))
    kept = target.join(touched, keys, "left_anti")
    fresh = winners.where(~F.col("deleted")).select(*target.columns)
    return kept.unionByName(fresh)


def upsert_latest(target: DataFrame | None, rows: DataFrame, keys: list[str],
                  order: list[Column]) -> DataFrame:
    """Upsert ``rows`` into ``target`` keeping the greatest row per key by ``order``.

    NULL key parts are key values of their own.  Re-applying the same rows
    changes nothing, because the winner is a pure function of the union.
    """
    both = rows if target is None else target.unionByName(rows)
    return latest_per_key(both, keys, order)


def rows_at_max_stamp(df: DataFrame, keys: list[str], stamp: str) -> DataFrame:
    """Every row carrying its key's newest stamp; ties and repeats survive.

    The per-key maximum is a partial aggregation; joining it back is a
    null-safe equi join that adaptive execution can split when a key is hot.
    """
    top = df.groupBy(*keys).agg(F.max(stamp).alias("__max"))
    top = top.select(*[F.col(k).alias(f"__k_{k}") for k in keys], "__max")
    cond = F.col(stamp) == F.col("__max")
    for k in keys:
        cond = cond & df[k].eqNullSafe(top[f"__k_{k}"])
    return df.join(top, cond, "inner").select(*df.columns)


def validity_ranges(df: DataFrame, keys: list[str], start: str, as_of,
                    start_alias: str = "valid_from", end_alias: str = "valid_to") -> DataFrame:
    """Give each record the range until the day before the next record's start.

    The last record of a group is valid until ``as_of``.  One sort per group
    of ``keys``; groups are small rate or price series.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(start))
    nxt = F.lead(F.col(start)).over(w)
    ranged = df.withColumn(end_alias, F.coalesce(F.date_sub(nxt, 1), F.lit(as_of).cast("date")))
    return ranged.withColumnRenamed(start, start_alias) if start != start_alias else ranged


def sync_snapshot(target: DataFrame | None, extract: DataFrame, key: str, stamp: str,
                  order: list[Column], deleted: str = "is_deleted",
                  overlap_minutes: int = 10, source_ids: DataFrame | None = None) -> DataFrame:
    """Keep a table in sync with a (partial) extract of the same object.

    Rows of the extract modified within ``overlap_minutes`` before the
    target's newest stamp, or later, replace the target's rows of those ids.
    Per id the greatest version by ``[stamp] + order`` wins; ids whose winner
    is deleted are removed; ``deleted`` is not output.  With ``source_ids``
    (every id the source still holds) ids absent from the source are removed.
    """
    if target is not None:
        high = target.agg(F.max(stamp)).first()[0]
        if high is not None:
            extract = extract.where(
                F.col(stamp) >= F.lit(high) - F.expr(f"INTERVAL {overlap_minutes} MINUTES"))
    winners = latest_per_key(extract, [key], [F.col(stamp), *order])
    live = winners.where(~F.coalesce(F.col(deleted), F.lit(False))).drop(deleted)
    if target is not None:
        touched = maybe_broadcast(winners.select(key))
        live = target.join(touched, [key], "left_anti").unionByName(live)
    if source_ids is not None:
        live = live.join(source_ids.select(key).distinct(), [key], "left_semi")
    return live


def merge_evolving(target: DataFrame, batch: DataFrame, key: str,
                   skip: Column | None = None) -> DataFrame:
    """Merge a batch whose schema may have gained columns into a table.

    New columns are added to the table (NULL for old rows); the batch's ids
    are replaced; batch rows matching ``skip`` (deleted, archived) are not
    reinserted.
    """
    touched = maybe_broadcast(batch.select(key).distinct())
    kept = target.join(touched, [key], "left_anti")
    fresh = batch if skip is None else batch.where(~F.coalesce(skip, F.lit(False)))
    cols = list(dict.fromkeys(target.columns + batch.columns))
    return kept.unionByName(fresh, allowMissingColumns=True).select(*cols)


def scd2_history(versions: DataFrame, key: str, tracked: list[str], stamp: str,
                 tie_order: list[Column], deleted: str = "is_deleted") -> DataFrame:
    """Type-2 history: one validity interval per run of identical tracked values.

    Versions sharing a stamp are reduced to the one ordered last by
    ``tie_order`` (then all other columns), so each stamp has one state and
    intervals are keyed by (key, valid_from); exact repeats count once.  An
    interval starts where the tracked values differ from the previous
    stamp's (NULL equal to NULL).  ``valid_to`` is the next interval's start;
    the last interval is current unless deleted, in which case it is closed
    at its own start.
    """
    per_stamp = latest_per_key(versions, [key, stamp], tie_order)
    w = Window.partitionBy(key).orderBy(F.col(stamp))
    snap = F.struct(*[F.col(c) for c in tracked])
    prev = F.lag(snap).over(w)
    marked = per_stamp.select(key, stamp, *tracked, prev.alias("__prev"), snap.alias("__cur"))
    starts = marked.where(F.col("__prev").isNull() | ~F.col("__cur").eqNullSafe(F.col("__prev")))
    nxt = F.lead(F.col(stamp)).over(w)
    is_last = nxt.isNull()
    gone = F.coalesce(F.col(deleted), F.lit(False))
    return starts.select(
        key, *tracked,
        F.col(stamp).alias("valid_from"),
        F.when(is_last & gone, F.col(stamp)).otherwise(nxt).alias("valid_to"),
        (is_last & ~gone).alias("is_current"))


def upsert_touched(state: DataFrame | None, batch: DataFrame, keys: list[str],
                   order: list[Column], null_safe: bool = True) -> DataFrame:
    """Upsert ``batch`` into ``state``, recomputing only the keys the batch touches.

    Rows of untouched keys pass through an anti join (the touched key set is
    broadcast when small), so an incremental batch does not re-aggregate the
    whole table.  With ``null_safe`` NULL key parts match each other.
    """
    fresh = latest_per_key(batch, keys, order)
    if state is None:
        return fresh
    touched = maybe_broadcast(fresh.select(*[F.col(k).alias(f"__t_{k}") for k in keys]).distinct())
    cond = None
    for k in keys:
        c = state[k].eqNullSafe(touched[f"__t_{k}"]) if null_safe else state[k] == touched[f"__t_{k}"]
        cond = c if cond is None else cond & c
    old = state.join(touched, cond, "left_semi")
    rest = state.join(touched, cond, "left_anti")
    merged = latest_per_key(old.unionByName(fresh), keys, order)
    return rest.unionByName(merged)


def upsert_file_feed(target: DataFrame | None, rows: DataFrame, keys: list[str], file_col: str,
                     account_pattern: str, stamp: str, event_time: str | None = None) -> DataFrame:
    """Upsert rows landed from report or lookup files.

    The account id is parsed from the file name with ``account_pattern``
    (first group; no match gives NULL).  Report rows win by event time,
    lookup rows by file name, then by load stamp.
    """
    acct = F.nullif(F.regexp_extract(F.col(file_col), account_pattern, 1), F.lit(""))
    tagged = rows.withColumn("account_id", acct)
    first = F.col(event_time) if event_time else F.col(file_col)
    return upsert_latest(target, tagged, keys + ["account_id"], [first, F.col(stamp)])


def scd2_merge(dim: DataFrame | None, snapshot: DataFrame, keys: list[str], tracked: list[str],
               at) -> DataFrame:
    """Merge a source snapshot into a type-2 dimension at time ``at``.

    The dimension has ``keys``, ``tracked``, ``valid_from`` and ``valid_to``
    (NULL = current).  Current rows whose key vanished or whose tracked values
    changed (NULL equal to NULL) are closed at ``at``; changed and new keys
    open a row from ``at``; closed history passes through untouched.
    """
    at_col = F.lit(at).cast("timestamp")
    snap = snapshot.select(*keys, *tracked)
    if dim is None:
        return snap.select(*keys, *tracked, at_col.alias("valid_from"),
                           F.lit(None).cast("timestamp").alias("valid_to"))
    history = dim.where(F.col("valid_to").isNotNull())
    current = dim.where(F.col("valid_to").isNull())
    s = snap.select(*[F.col(k).alias(f"__s_{k}") for k in keys], *[F.col(t).alias(f"__s_{t}") for t in tracked])
    cond = None
    for k in keys:
        c = current[k] == s[f"__s_{k}"]
        cond = c if cond is None else cond & c
    j = current.join(s, cond, "full")
    same = None
    for t in tracked:
        c = F.col(t).eqNullSafe(F.col(f"__s_{t}"))
        same = c if same is None else same & c
    matched = F.col(keys[0]).isNotNull() & F.col(f"__s_{keys[0]}").isNotNull()
    kept = j.where(matched & same).select(*keys, *tracked, "valid_from", "valid_to")
    closed = j.where(F.col(keys[0]).isNotNull() & (~matched | ~same)).select(
        *keys, *tracked, "valid_from", at_col.alias("valid_to"))
    opened = j.where(F.col(f"__s_{keys[0]}").isNotNull() & (~matched | ~same)).select(
        *[F.col(f"__s_{k}").alias(k) for k in keys], *[F.col(f"__s_{t}").alias(t) for t in tracked],
        at_col.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))
    return history.select(*keys, *tracked, "valid_from", "valid_to").unionByName(kept) \
        .unionByName(closed).unionByName(opened)


def upsert_max_stamp(target: DataFrame | None, log: DataFrame, keys: list[str], stamp: str) -> DataFrame:
    """Land every row at its key's newest stamp (ties kept), then replace those keys in the target.

    The replacement is unconditional: a landed key's rows replace the
    target's rows for that key whatever their stamps.
    """
    landed = rows_at_max_stamp(log, keys, stamp)
    if target is None:
        return landed
    touched = maybe_broadcast(landed.select(*[F.col(k).alias(f"__t_{k}") for k in keys]).distinct())
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(touched[f"__t_{k}"])
        cond = c if cond is None else cond & c
    return target.join(touched, cond, "left_anti").unionByName(landed)
