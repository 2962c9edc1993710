"""Tests for the corpus job CLI. The archive and chat turns are synthetic."""

import gzip

from sitevec.llm.__main__ import main
from sitevec.llm.archives import read_archive_files
from sitevec.llm.warc import read_warc
from tests.llm.support import write_corpus
from tests.support import collect_tuples


def test_convert_archives_writes_warc_and_unreadable_records(spark, tmp_path):
    (tmp_path / "in").mkdir()
    content = (
        b"http://a.example/ 192.0.2.7 19961104142103 text/plain 2\nhi\nbroken line\n"
    )
    (tmp_path / "in/a.arc.gz").write_bytes(gzip.compress(content))
    (tmp_path / "in/notes.txt").write_text("not an archive")
    main(
        ["convert_archives", "--data", f"{tmp_path}/in", "--out", f"{tmp_path}/out"],
        spark,
    )
    assert (
        read_warc(read_archive_files(spark, f"{tmp_path}/out/warc")).first()["payload"]
        == b"hi"
    )
    unreadable_df = spark.read.parquet(f"{tmp_path}/out/unreadable")
    assert collect_tuples(unreadable_df, "error") == [("bad header line",)]


def test_format_chat_log_writes_transcripts(spark, tmp_path):
    schema = (
        "conv_id int, message_id int, seq int, kind string, role string, text string"
    )
    events = [(1, 1, 2, "delta", None, "lo"), (1, 1, 1, "delta", "user", "hel")]
    data_dir = write_corpus(spark, tmp_path, chat_events=(schema, events))
    main(["format_chat_log", "--data", data_dir, "--out", f"{tmp_path}/out"], spark)
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert collect_tuples(output_df, "formatted") == [
        ("<|im_start|>user\nhello<|im_end|>\n",)
    ]
