from pathlib import Path
from types import SimpleNamespace

import pytest

from tablehaul.storage import Storage, scratch_folder, get_scratch_root


def make_fake_session(master: str, checkpoint_dir: str | None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    assert (
        get_scratch_root(make_fake_session("yarn", "hdfs:///scratch/"))
        == "hdfs:///scratch"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(make_fake_session("yarn", None))


def test_scratch_folder_cleanup_deletes_only_its_own_files(spark):
    storage = Storage(spark)
    with scratch_folder(spark, "outer") as outer:
        storage.write_text(f"{outer}/note", "é")
        with scratch_folder(spark, "outer") as inner:
            storage.write_text(f"{inner}/note", "")
        assert not storage.exists(inner)
        assert storage.read_text(f"{outer}/note") == "é"


def test_move_does_not_overwrite_existing_destination(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(name)
    with pytest.raises(OSError):
        Storage(spark).move(str(tmp_path / "a"), str(tmp_path / "b"))
    assert Path(tmp_path, "b").read_text() == "b"
