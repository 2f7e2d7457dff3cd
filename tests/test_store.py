"""Commits of snapshots: conflicts, interrupted ones, and removal under readers."""

import tempfile
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from statline.plans.store import CommitConflict, SnapshotStore
from statline.spec import PLAYERS, TABLES


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def publish(store, player_id):
    sid = store.new_snapshot_id()
    for name, table in TABLES.items():
        rows = [(player_id, "n", None, 1, 1, 1, 0, "Y", "s")] if table is PLAYERS else []
        store.write_table(sid, name, store.spark.createDataFrame(rows, table.schema))
    store.commit(sid)
    return sid


def current_player(store):
    return store.current_tables()["players"].first()["player_id"]


def test_of_loads_at_the_same_time_one_wins(spark, root):
    loads = [(SnapshotStore(spark, root), None) for _ in range(6)]
    loads = [(store, store.new_snapshot_id()) for store, _ in loads]

    def commit(load):
        try:
            load[0].commit(load[1])
        except CommitConflict:
            return None
        return load[1]
    with ThreadPoolExecutor(6) as pool:
        won = [sid for sid in pool.map(commit, loads) if sid]
    assert len(won) == 1 and SnapshotStore(spark, root).current_id() == won[0]


def test_a_later_load_sees_the_conflict(spark, root):
    store = SnapshotStore(spark, root)
    slow = store.new_snapshot_id()
    publish(SnapshotStore(spark, root), 1)
    with pytest.raises(CommitConflict):
        store.commit(slow)
    assert current_player(store) == 1
    publish(store, 2)
    assert current_player(store) == 2


def test_interrupted_commits_do_no_harm(spark, root):
    store = SnapshotStore(spark, root)
    assert store.current_tables() is None
    # As a load leaves it that is killed between creating its commit and naming its snapshot.
    Path(root, "commits").mkdir()
    Path(root, "commits", "000000000001").touch()
    assert store.current_tables() is None
    publish(store, 7)
    Path(root, "commits", "000000000003").touch()
    assert current_player(SnapshotStore(spark, root)) == 7
    publish(store, 8)
    assert current_player(store) == 8


def test_replaced_snapshots_stay_while_they_are_read(spark, root):
    store = SnapshotStore(spark, root)
    first = publish(store, 1)
    with SnapshotStore(spark, root).reading() as tables:
        later = [publish(store, k) for k in (2, 3, 4)]
        assert store.remove_replaced(keep=1) == [later[0]]
        assert tables["players"].first()["player_id"] == 1
    assert store.remove_replaced(keep=1) == [first]
    assert sorted(p.name for p in Path(root, "snapshots").iterdir()) == sorted(later[1:])
    assert current_player(store) == 4
    assert SnapshotStore(spark, root).remove_replaced(keep=0) == []
