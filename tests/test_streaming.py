"""Streaming first-day features: late and shuffled arrival, stop and restart.

The tests copy the events into several files in a scratch folder, stream
part of them, stop, add the rest and restart from the checkpoint. The
final table must equal the batch result with no row lost or counted twice.
"""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from anchorwin.plans import sql as reference_sql
from anchorwin.plans.features import vital_features
from anchorwin.streaming import first_day as S
from anchorwin.sources.tables import read_table
from oracle import compare


def split_into_files(src: str, dest_dir: str, parts: int, seed: int = 1) -> list[str]:
    """Write the rows of ``src`` in a shuffled order as ``parts`` Parquet files (not yet visible)."""
    table = pq.read_table(src)
    import numpy as np

    order = np.random.default_rng(seed).permutation(table.num_rows)
    table = table.take(order)
    staged = []
    size = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(dest_dir, f"staged-{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        staged.append(path)
    return staged


def publish(staged: list[str], folder: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for path in staged:
        shutil.copy(path, os.path.join(folder, os.path.basename(path).replace("staged", "part")))


def run_twice(spark, root, name, state_of, finish, check):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    staged = split_into_files(os.path.join(root, f"{name}.parquet"), scratch, parts=4)
    source_root = os.path.join(scratch, "tables")
    folder = os.path.join(source_root, f"{name}.parquet")
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    publish(staged[:2], folder)
    state = state_of(S.stream_table(spark, source_root, name, max_files_per_trigger=1))
    S.start_upserting(state, finish, table, checkpoint).awaitTermination()
    partial = S.latest_rows(spark, table).count()
    publish(staged[2:], folder)
    state = state_of(S.stream_table(spark, source_root, name, max_files_per_trigger=1))
    S.start_upserting(state, finish, table, checkpoint).awaitTermination()
    # A third start finds nothing new and changes nothing.
    S.start_upserting(state, finish, table, checkpoint).awaitTermination()
    n = check(S.latest_rows(spark, table))
    assert 0 < partial <= n


@pytest.mark.parametrize("where", ["sf0001", "odd"])
def test_vital_stream_equals_batch(spark, request, where):
    root = request.getfixturevalue(where)
    d_items, stays = read_table(spark, root, "d_items"), read_table(spark, root, "icu_stays")
    batch = {r.stay_id: r for r in vital_features(read_table(spark, root, "chartevents"), d_items, stays).collect()}

    def check(stream):
        rows = stream.select(*next(iter(batch.values())).__fields__).collect()
        assert len(rows) == len(batch)
        for r in rows:
            want = batch[r.stay_id]
            assert [v is None for v in r] == [v is None for v in want]
            assert [v or 0 for v in r] == pytest.approx([v or 0 for v in want], rel=1e-9)
        return len(rows)

    run_twice(spark, root, "chartevents", lambda ev: S.vital_running_state(ev, d_items, stays),
              S.finish_vital_rows, check)


@pytest.mark.parametrize("where", ["sf0001", "odd"])
def test_note_stream_equals_batch(spark, request, where):
    root = request.getfixturevalue(where)
    stays = read_table(spark, root, "icu_stays")
    sql = f"SELECT * FROM ({reference_sql.load('note_features')}) WHERE rad_note_count_24h > 0"
    run_twice(spark, root, "icu_radiology_notes", lambda n: S.note_running_state(n, stays),
              S.finish_note_rows, lambda stream: compare(stream, root, sql))
