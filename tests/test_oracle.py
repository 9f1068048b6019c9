"""Every job against its reference SQL on the small and the odd table folders."""

import os

import pytest

from job_sql import JOB_SQL, ORDERED
from oracle import compare, duck
from sentinela.plans import jobs

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no table folder {request.param}")
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(JOB_SQL))
def test_job_matches_reference_sql(spark, folder, name):
    root, con = folder
    msg = compare(getattr(jobs, name)(spark, root), con, JOB_SQL[name], ordered=name in ORDERED)
    assert msg is None, msg
