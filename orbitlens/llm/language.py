"""Language identification by compression.

Text compresses best after text of its own language.  Each language has a raw
zstandard dictionary made of sample texts; a text is compressed once with each of
them, in pieces so that the dictionary counts in long texts too, and the language
with the smallest result wins.  If the runner-up comes close, the answer is marked
as unreliable.

Defined results: a null text, or one without letters, is ``und`` with score 0;
languages tie in alphabetical order; equal texts get equal answers; if no
language could be learned, every answer is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
_PIECE = 4096
_LETTER = regex.compile(r"\p{L}")


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_texts: int = 150,
                    sample_chars: int = 300) -> dict[str, bytes]:
    """Dictionary content per language, from excerpts of up to ``sample_texts`` of its texts.

    Each text gives one excerpt of ``sample_chars`` characters, from a place set by
    a hash of the whole text, so a common opening doesn't stand for a language.
    Equal excerpts count once.  Which ones are taken is set by their hash, so the
    same corpus gives the same dictionaries.  Rows without text or language are
    left out.
    """
    pick = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    body = F.col(f"`{text}`")
    places = F.greatest(F.length(body) - sample_chars, F.lit(0)) + 1
    excerpt = F.substring(body, F.pmod(F.xxhash64(body), places).cast("int") + 1, F.lit(sample_chars))
    rows = (labelled.select(F.col(f"`{lang}`").alias("lang"), F.lower(excerpt).alias("text"))
            .filter("lang is not null and text is not null").distinct()
            .withColumn("n", F.row_number().over(pick)).filter(F.col("n") <= sample_texts).collect())
    texts: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.n)):
        texts.setdefault(row.lang, []).append(row.text)
    return {k: "\n".join(v).encode() for k, v in texts.items()}


def identify(docs: DataFrame, languages: dict[str, bytes], text: str = "text", narrow: float = 0.01) -> DataFrame:
    """Adds ``language``: a struct of ``lang``, ``score`` from 0 to 1 and ``reliable``.

    The score halves the chance of a language with every byte that it needs more
    than the best.  An answer is unreliable if the runner-up needs less than the
    share ``narrow`` more.
    """
    row = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row")
    source = docs.select(row, F.col(f"`{text}`").alias("text"))
    known = docs.sparkSession.sparkContext.broadcast(languages)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = []
        for name, content in sorted(known.value.items()):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=6)
            coders.append((name, zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False)))

        def answer(body: str | None) -> tuple[str, float, bool]:
            if not coders or body is None or not _LETTER.search(body):
                return UNKNOWN, 0.0, False
            data = body.lower().encode("utf-8", "replace")
            pieces = [data[i:i + _PIECE] for i in range(0, len(data), _PIECE)]
            sizes = sorted((sum(len(c.compress(p)) for p in pieces), name) for name, c in coders)
            best = sizes[0][0]
            chance = 1 / sum(2.0 ** max(best - size, -1000) for size, _ in sizes)
            return sizes[0][1], chance, len(sizes) == 1 or sizes[1][0] - best >= narrow * best

        for batch in batches:
            lang, score, reliable = zip(*[answer(t.as_py()) for t in batch.column(1)]) if batch.num_rows else ((), (), ())
            result = pa.StructArray.from_arrays(
                [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(reliable, pa.bool_())],
                ["lang", "score", "reliable"])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), result], ["row", "text", "language"])

    found = source.mapInArrow(classify, f"row {source.schema['row'].dataType.simpleString()}, text string, "
                                        "language struct<lang:string,score:double,reliable:boolean>")
    return found.select(*[F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns], "language")
