"""Digests of long ordered id sequences (shards, merged stores, range reads).

MD5 is sequential, so a group's fragments are hash-partitioned by group,
sorted inside the partition and streamed through one running digest: memory
stays at one Arrow batch however long the sequence. Short sequences (a
training sample) use ``functions.ids_md5`` on an assembled array instead.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from shardloom.sources.npy import _DigestState, _rows

_ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "bigint": pa.int64()}


def ordered_digest(
    fragments: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    ids_col: str = "ids",
) -> DataFrame:
    """Per group: ``n_tokens, ids_md5, first_token, last_token`` of its ids in order.

    ``ids_md5`` is the lower-case hex MD5 of all ids of the group written as
    decimals joined by ','; first and last tokens are null for an empty group.
    """
    group_cols = list(group_cols)
    types = dict(fragments.dtypes)
    ordered = fragments.select(*group_cols, *order_cols, ids_col).repartition(*group_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    schema = pa.schema(
        [(c, _ARROW[types[c]]) for c in group_cols]
        + [("n_tokens", pa.int64()), ("ids_md5", pa.string()),
           ("first_token", pa.int64()), ("last_token", pa.int64())]
    )

    def digest(batches):
        out = {name: [] for name in schema.names}
        key = None
        state = None

        def finish(k, st):
            for c, v in zip(group_cols, k):
                out[c].append(v)
            out["n_tokens"].append(st.n)
            out["ids_md5"].append(st.hexdigest())
            out["first_token"].append(st.first)
            out["last_token"].append(st.last)

        for batch in batches:
            keys = list(zip(*[batch.column(c).to_pylist() for c in group_cols]))
            for i, ids in _rows(batch, ids_col):
                if keys[i] != key:
                    if state is not None:
                        finish(key, state)
                    key, state = keys[i], _DigestState()
                state.update(ids)
        if state is not None:
            finish(key, state)
        yield pa.RecordBatch.from_pydict(out, schema=schema)

    ddl = ", ".join(f"{c} {types[c]}" for c in group_cols)
    return ordered.mapInArrow(
        digest, f"{ddl}, n_tokens long, ids_md5 string, first_token long, last_token long"
    )
