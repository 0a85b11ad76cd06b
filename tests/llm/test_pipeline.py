"""The corpus pipeline from raw documents to packed sequences."""

import os
from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from orbitlens.llm import simhash
from orbitlens.llm.queries import document_quality, table


def test_pipeline_keeps_one_document_of_each_group_and_packs_it_whole(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    packed = corpus_pipeline.run(spark, folder).collect()
    good = {r.doc_id for r in document_quality(spark, folder).collect() if r.kept}
    # Groups of the documents that the first stage keeps; a rejected one links nothing.
    left = table(spark, folder, "documents").filter(F.col("doc_id").isin(good))
    groups = {r.key: r.component_id for r in simhash.group_near_duplicates(left).collect()}
    kept = {r.doc_id for r in packed}
    assert kept and kept <= good
    assert len({groups[d] for d in kept}) == len(kept)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        pieces[r.doc_id].append((r.start, r.length, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in pieces.values():
        at = 0
        for start, length, _ in sorted(own):
            assert start == at
            at += length
        assert {total for *_, total in own} == {at}
    for own in sequences.values():
        assert sum(length for _, length in own) <= 1024
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(own), sorted(own)[1:]))
