from __future__ import annotations

import os
import tempfile

import pytest

from rankcast.session import STORAGE_SETTING, checkpoint_dir, local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session("rankcast-tests")
    scratch = tempfile.mkdtemp(prefix="rankcast-tests-")
    if checkpoint_dir(s) is None:
        s.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    s.conf.set(STORAGE_SETTING, scratch + "/storage")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="rankcast-case-")
