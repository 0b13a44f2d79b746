from unittest.mock import patch

from py4j.java_gateway import JavaMember

from loadcast.sources.files import list_file_sizes


def test_file_listing_jvm_calls_do_not_grow_with_directory_count(spark, tmp_path):
    def count_jvm_calls(n_dirs):
        root = tmp_path / str(n_dirs)
        for size in range(n_dirs):
            (root / f"{size}/empty").mkdir(parents=True)
            (root / f"{size}/_a, b\n.csv").write_bytes(b"x" * size)
        original_call = JavaMember.__call__
        with patch.object(
            JavaMember, "__call__", autospec=True, side_effect=original_call
        ) as call_spy:
            actual = sorted(list_file_sizes(spark, str(root)))
        assert actual == sorted(
            (f"/{size}/_a,%20b%0A.csv", size) for size in range(n_dirs)
        )
        return call_spy.call_count

    assert count_jvm_calls(2) >= count_jvm_calls(40)
