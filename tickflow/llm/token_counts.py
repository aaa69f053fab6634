"""Token counts of sections, from documents that are encoded once and whole.

Encoding sections one by one changes the tokens at their edges. Here the whole text is
encoded, each token's character span is joined with the sections' spans, and a token that
crosses a boundary belongs to the section that holds its first character. A token that
starts outside all sections belongs to the next one that it reaches into, if any.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the vocabulary's texts are split before byte pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: So much white space in a row is encoded without the pattern, which would run out of stack.
WHITE_SPACE = re.compile(r"[ \t\n\r\x0b\x0c\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{5000,}")
COUNTS = "section int, name string, start int, end int, n_tokens long"


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding in a rank file (token in base 64 and its number on each line) and its tokens' bytes."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The text's tokens.

    The pattern takes a run of white space as one piece, but for its last character where
    a word follows. Very long runs are cut out by that rule, so the tokens stay the same.
    """
    tokens, start = [], 0
    for run in WHITE_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        tokens += encoding.encode_ordinary(text[start : run.start()]) + encoding._encode_single_piece(text[run.start() : end])
        start = end
    return tokens + encoding.encode_ordinary(text[start:])


def line_sections(text: str) -> list[tuple[str | None, int, int]]:
    """Each line with its line break as a section without a name."""
    ends = np.cumsum([len(x) + 1 for x in text.split("\n")]).tolist()
    return [(None, start, min(end, len(text))) for start, end in zip([0, *ends], ends)]


def section_tokens(text: str, sections: list[tuple[str | None, int, int]], path: str) -> np.ndarray:
    """Number of tokens of each section, given as (name, start, end) in characters, in order, not overlapping."""
    encoding, sizes = load_encoding(path)
    data = text.encode()
    ends = np.cumsum(sizes[encode(encoding, text)])
    if len(data) > len(text):  # from bytes to the characters that hold them
        letters = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        starts, ends = letters[np.concatenate(([0], ends[:-1])).astype(int)] - 1 if len(ends) else ends, letters[ends - 1]
    else:
        starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
    begin, finish = (np.array([s[k] for s in sections], np.int64) for k in (1, 2))
    place = np.searchsorted(finish, starts, side="right")  # the first section that ends after the token's start
    reached = place < len(sections)
    reached[reached] = begin[place[reached]] < ends[reached]
    return np.bincount(place[reached], minlength=len(sections))


def count_section_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", sections_col: str | None = None) -> DataFrame:
    """One row for each section of each document, with the number of tokens that belong to it.

    ``vocabulary`` is the path of a rank file that all executors can read.
    ``sections_col`` holds an array of (name, start, end) in characters, in order and
    without overlap; if not given, each line with its line break is a section, so that a
    document's counts add up to its tokens. A null text is empty: one line without
    tokens. Null or empty sections give no rows. Repeated rows and null ids are counted
    like others; other columns are ignored.
    """
    sections = F.col(sections_col) if sections_col else F.lit(None).cast("array<struct<name: string, start: int, end: int>>")
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), sections.alias("sections"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, owners = [], []
            for k, text in enumerate(batch["text"]):
                text = text.as_py()
                own = [tuple(s.values()) for s in batch["sections"][k].as_py() or ()] if sections_col else line_sections(text)
                rows += [(i, *s, n) for i, (s, n) in enumerate(zip(own, section_tokens(text, own, vocabulary).tolist()))]
                owners += [k] * len(own)
            kinds = (pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.int64())
            counts = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(owners, pa.int32())), *counts], names=["id", "section", "name", "start", "end", "n_tokens"])

    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, {COUNTS}").withColumnRenamed("id", id_col)


def line_token_report(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document, by the vocabulary in the folder that TOKENIZER_DIR names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_section_tokens(spark.read.parquet(f"{root}/documents.parquet"), vocabulary).drop("name")
