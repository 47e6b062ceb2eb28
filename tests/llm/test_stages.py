import json

import pytest

from rollcall.llm.stages import run_stages
from tests.helpers import count_rows
from tests.llm.corpus import documents


def make_filter_stage(condition, calls):
    def apply_filter(spark, docs_df, data_dir):
        calls.append(condition)
        return docs_df.filter(condition)

    return apply_filter


def test_resumes_from_last_checkpoint_after_write_failure(spark, tmp_path):
    docs_df = documents(spark, ["a", None, "", "d"])
    calls = []
    first_stage = ("first", make_filter_stage("doc_id > 0", calls))
    failing_stage = (
        "second",
        make_filter_stage("IF(doc_id = 3, raise_error('disk full'), true)", []),
    )
    with pytest.raises(Exception, match="disk full"):
        run_stages([first_stage, failing_stage], docs_df, "corpus", str(tmp_path))

    fixed_stage = ("second", make_filter_stage("doc_id < 3", calls))
    result_df = run_stages([first_stage, fixed_stage], docs_df, "corpus", str(tmp_path))
    assert calls == ["doc_id > 0", "doc_id < 3"]
    assert result_df.dtypes == docs_df.dtypes and count_rows(result_df) == count_rows(
        docs_df.filter("doc_id IN (1, 2)")
    )
    manifest_paths = sorted(tmp_path.glob("[0-9]-*.json"))
    assert [json.loads(path.read_text())["rows"] for path in manifest_paths] == [3, 2]


@pytest.mark.parametrize(
    ("name", "data_dir"), [("other", "corpus"), ("only", "other corpus")]
)
def test_rejects_checkpoint_dir_from_another_run(spark, tmp_path, name, data_dir):
    empty_df = documents(spark, [])
    stage = make_filter_stage("true", [])
    assert (
        run_stages([("only", stage)], empty_df, "corpus", str(tmp_path)).collect() == []
    )
    with pytest.raises(ValueError, match="another run"):
        run_stages([(name, stage)], empty_df, data_dir, str(tmp_path))
