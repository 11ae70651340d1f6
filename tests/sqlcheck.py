"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import datetime
import math

import duckdb

TABLES = ["web_docs", "shard_chunks", "store_manifests", "train_runs", "data_stages", "checkpoints",
          "token_requests"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def rows(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def assert_same(spark_df, folder, sql):
    columns = spark_df.columns
    got = rows([r.asDict() for r in spark_df.collect()], columns)
    con = duck(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = rows([dict(zip(names, r)) for r in cur.fetchall()], columns)
    assert len(got) == len(want)
    assert got == want
