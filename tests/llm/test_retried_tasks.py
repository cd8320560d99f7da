"""Test that results are unchanged when every task reading the input fails midway and is retried."""

from collections import Counter

import pytest
from pyspark import TaskContext

from platewear.llm.capture_index import build_capture_histories
from platewear.llm.chat import format_conversations, to_message_events
from platewear.llm.language_model import LanguageModel
from platewear.llm.mixing import SourceMixer, assign_cyclic_weights
from platewear.llm.packing import SequencePacker
from platewear.llm.quality_rules import QualityRules
from platewear.llm.simhash import SimHash
from platewear.llm.warc import ArchiveWriter
from tests.building import table
from tests.llm.corpus import documents, make_prose

ROWS = [
    (n, make_prose(n % 50, 60 + n), "aa", ("web", "web", "news")[n % 3])
    for n in range(60)
]


def as_chats(rows):
    turns_df = rows.selectExpr(
        "doc_id % 7 AS conv_id", "doc_id AS turn", "source AS role", "text"
    )
    return format_conversations(to_message_events(turns_df))


OPERATORS = {
    "chat": as_chats,
    "mixing": lambda rows: SourceMixer(block_words=64)
    .mix(rows, assign_cyclic_weights(rows))
    .usage(),
    "simhash": SimHash().groups,
    "packing": SequencePacker(length=256).pack,
    "rules": QualityRules().assess,
    "language model": lambda rows: LanguageModel.fit(rows).score(rows),
}


def inject_task_failures(rows, num_failures: int, marker_dir):
    """Pass rows through unchanged, failing each task's first ``num_failures`` attempts.

    Each failed attempt writes a marker file to ``marker_dir``.
    """

    def fail_or_pass_through(batches):
        task_context = TaskContext.get()
        for batch in batches:
            if task_context.attemptNumber() < num_failures:
                yield batch[: len(batch) // 2]
                (marker_dir / str(task_context.taskAttemptId())).touch()
                raise OSError("This task is meant to die")
            yield batch

    return rows.mapInArrow(fail_or_pass_through, rows.schema)


@pytest.mark.parametrize("operator", OPERATORS)
def test_task_retry_produces_same_rows(spark, tmp_path, operator):
    df = documents(spark, ROWS).coalesce(2)
    baseline, retried = (
        Counter(
            map(
                str,
                OPERATORS[operator](
                    inject_task_failures(df, num_failures, tmp_path)
                ).collect(),
            )
        )
        for num_failures in (0, 1)
    )
    assert any(tmp_path.iterdir())
    assert retried == baseline


def test_archives_from_failed_attempts_are_not_indexed(spark, tmp_path):
    class FailingWriter(ArchiveWriter):
        def _write_partition(self, folder, batches):
            for manifest_batch in super()._write_partition(folder, batches):
                yield manifest_batch
                if TaskContext.get().attemptNumber() == 0:
                    raise OSError("This task is meant to die")

    pages = [(n, f"http://a.example/{n}", text) for n, text, *_ in ROWS]
    pages = table(spark, "page_id BIGINT, url STRING, html STRING", pages).coalesce(2)
    manifest_df = FailingWriter(archive_bytes=4000).write(pages, str(tmp_path))
    assert len(list(tmp_path.iterdir())) == manifest_df.count() + 2
    assert sorted(
        row.page_id for row in build_capture_histories(manifest_df).collect()
    ) == list(range(60))
