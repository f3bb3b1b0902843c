"""Test which filesystems tasks can write to. The URIs are fake and no connections are made."""

from unittest import mock

import pytest

from rollcall.llm import task_files
from rollcall.llm.token_files import write_token_files
from rollcall.llm.warc import write_archive


def test_maps_s3a_scheme_to_s3_for_arrow():
    with mock.patch.object(task_files, "FileSystem") as mock_fs:
        mock_fs.from_uri.return_value = mock_fs, "bucket/corpus"
        task_files.open_file("s3a://bucket/corpus", "part")
    mock_fs.from_uri.assert_called_once_with("s3://bucket/corpus")
    mock_fs.open_input_file.assert_called_once_with("bucket/corpus/part")


@pytest.mark.parametrize("folder", ["dbfs:/corpus", "wasbs://box@account/corpus"])
def test_unsupported_filesystem_fails_fast(folder):
    with pytest.raises(ValueError, match="tasks cannot write"):
        write_archive(None, folder)
    with pytest.raises(ValueError, match="tasks cannot write"):
        write_token_files(None, folder, None)
