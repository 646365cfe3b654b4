"""Side inputs: enrich one stream with the windowed aggregates of another."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.columns import pack, unpack
from sluiceway.functions.times import ZERO_DURATION, micros
from sluiceway.operators.joins import SALT_COLUMN, salt_join_inputs
from sluiceway.operators.windows import WINDOW, Windows
from sluiceway.streaming.clock import assign_open_windows
from sluiceway.streaming.folds import AggregateLayout, NumericAggregate
from sluiceway.streaming.state import Rows, StateUpdate, aggregate_batch, process_keyed


def with_side_aggregates(
    main: DataFrame,
    side: DataFrame,
    time_col: str,
    windows: Windows,
    aggregates: Mapping[str, NumericAggregate],
    default: Any = None,
    lateness: timedelta = ZERO_DURATION,
    num_salts: int = 4,
) -> DataFrame:
    """Add to each main row its window and the ``aggregates`` of the side rows that arrived before the window's end.

    Rows are buffered until the watermarks of both streams have passed the window end, and get ``default`` if the
    side input had no rows. Main rows may be up to ``lateness`` late, after which the window's state is evicted.
    A window's buffered rows are salted across ``num_salts`` state entries, each with its own copy of the aggregates.
    """
    layout, input_cols = AggregateLayout.of(side, aggregates)
    windowed_main = assign_open_windows(main, time_col, windows, lateness).select(
        *WINDOW, pack(F.struct(*main.columns)).alias("_row")
    )
    windowed_main, windowed_side = salt_join_inputs(
        windowed_main,
        assign_open_windows(side, time_col, windows).select(*WINDOW, *input_cols),
        num_salts,
    )
    windowed_main = windowed_main.withColumns(
        {"_copies": F.lit(1).cast("long")}
        | dict(zip(layout.columns, map(F.lit, layout.nothing)))
    )
    combined = windowed_main.unionByName(
        windowed_side.withColumns({"_row": F.lit(""), "_copies": F.lit(0)})
    )

    schema = ", ".join(
        [
            "_row string",
            *(
                f"total_{name} {dtype}"
                for name, dtype in zip(layout.names, layout.types)
            ),
        ]
    )
    pre_aggregate = partial(
        aggregate_batch,
        aggregates={"_copies": "sum", **dict(zip(layout.columns, layout.kinds))},
    )
    update_fn = partial(_update_state, layout, micros(lateness))
    with_end_micros = combined.withColumn("_end", F.unix_micros("window_end"))
    emitted = process_keyed(
        with_end_micros,
        [*WINDOW, SALT_COLUMN],
        [],
        update_fn,
        schema,
        reduce=pre_aggregate,
    )
    aggregate_cols = (
        F.when(F.col("total_rows") > 0, F.col(f"total_{name}"))
        .otherwise(default)
        .alias(name)
        for name in aggregates
    )
    enriched = layout.with_nulls(emitted, ["total"]).withColumn(
        "_row", unpack("_row", main.schema)
    )
    return enriched.select(
        *(F.col("_row")[name].alias(name, metadata={}) for name in main.columns),
        *WINDOW,
        *aggregate_cols,
    )


def _update_state(
    amounts: AggregateLayout,
    lateness: int,
    state: tuple | None,
    rows: Rows | None,
    now: int,
) -> StateUpdate:
    window_end, totals, buffer = state or (int(rows["_end"][0]), amounts.nothing, [])
    if rows:
        buffer += zip(rows["_row"], rows["_copies"].tolist())
        totals = amounts.merge(
            totals, amounts.fold([rows[name].tolist() for name in amounts.columns])
        )
    if now < window_end:
        return StateUpdate((window_end, totals, buffer), wake_at=window_end)
    output = ((row, *totals) for row, count in buffer for _ in range(count))
    return StateUpdate(
        (window_end, totals, []) if now < window_end + lateness else None,
        output,
        window_end + lateness,
    )
