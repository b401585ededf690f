"""Stateful streaming helpers backed by Spark's state store.

Each batch loads state only for its own keys, so its cost scales with batch size rather than stream
history. Rows are pre-aggregated map-side, so a hot key shuffles only a few rows to the task that
holds its state.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import chain

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    date_from_unix_date,
    from_json,
    struct,
    to_json,
    transform,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from docketry.streaming.sinks import cached, start

MergeFn = Callable[[list[dict]], list[dict]]


def start_with_summary(
    name: str,
    stream: DataFrame,
    summary: DataFrame,
    out_dir: str,
    write_batch: Callable[[DataFrame, DataFrame, int], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each batch and its updated ``summary`` rows to ``write_batch``.

    ``summary`` is a streaming aggregation over the same source as ``stream``. Its rows reflect all
    input received for their keys, including the current batch.
    """

    def split_and_write(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            split_dfs = (
                cached_df.dropna(subset=column).select(f"{column}.*")
                for column in ("row", "known")
            )
            write_batch(*split_dfs, batch_id)

    combined_df = stream.select(struct("*").alias("row")).unionByName(
        summary.select(struct("*").alias("known")), allowMissingColumns=True
    )
    return start(
        name, combined_df, out_dir, split_and_write, trigger_interval, "update"
    )


def merge_state_per_case(items: DataFrame, merge_fn: MergeFn) -> DataFrame:
    """Return an update-mode stream of each changed case's state ``before`` and ``after`` a batch.

    Use this for state that no built-in aggregate supports. An item is a row without its
    ``case_code``. ``merge_fn`` reduces a list of items, passed as dicts with dates as epoch days.
    It must be commutative and associative, since it is also applied to partial results.
    """
    is_date_by_field = {
        name: dtype == "date" for name, dtype in items.dtypes if name != "case_code"
    }
    item_struct = struct(
        *(
            unix_date(name).alias(name) if is_date_by_field[name] else name
            for name in is_date_by_field
        )
    )
    state_schema = items.select(array(item_struct)).schema[0].dataType

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cases = pa.table(batch).group_by("case_code", use_threads=False)
            cases = cases.aggregate([("item", "list")])
            items_per_case = pc.binary_join(cases["item_list"], ",").to_pylist()
            merged = [
                json.dumps(merge_fn(json.loads(f"[{items_json}]")))
                for items_json in items_per_case
            ]
            yield from pa.table(
                {"case_code": cases["case_code"], "merged": merged}
            ).to_batches()

    def update_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        (before,) = state.getOption or ("[]",)
        state_items = json.loads(before)
        for pdf in pdf_iter:
            state_items = merge_fn(
                [*state_items, *chain.from_iterable(map(json.loads, pdf["merged"]))]
            )
        if (after := json.dumps(state_items)) != before:
            state.update((after,))
            yield pd.DataFrame(
                [(*key, before, after)], columns=["case_code", "before", "after"]
            )

    def restore_dates(item: Column) -> Column:
        values = (
            date_from_unix_date(item[n]) if is_date_by_field[n] else item[n]
            for n in is_date_by_field
        )
        return struct(
            *(value.alias(name) for name, value in zip(is_date_by_field, values))
        )

    changes_df = (
        items.select(
            "case_code",
            to_json(item_struct, {"ignoreNullFields": "false"}).alias("item"),
        )
        .mapInArrow(pre_aggregate, "case_code string, merged string")
        .groupBy("case_code")
        .applyInPandasWithState(
            update_state,
            "case_code string, before string, after string",
            "merged string",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    return changes_df.withColumns(
        {
            column: transform(from_json(column, state_schema), restore_dates)
            for column in ("before", "after")
        }
    )
