from types import SimpleNamespace

import pytest

from tarmac.session import work_dir


def _session(master: str, folder: str | None = None):
    made = []
    context = SimpleNamespace(master=master, applicationId=f"{master}-{folder}", setCheckpointDir=made.append)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: folder), sparkContext=context), made


def test_named_folder_is_used():
    session, made = _session("spark://host:7077", "/shared/")
    assert work_dir(session) == "/shared" and made == ["/shared/"]


def test_local_session_gets_one_folder():
    session, made = _session("local[4]")
    assert work_dir(session) == work_dir(session) == made[0]


def test_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        work_dir(_session("local-cluster[2,1,1024]")[0])
