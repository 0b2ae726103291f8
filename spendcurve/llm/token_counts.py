"""Exact token counts of texts and of all their prefixes, for a SentencePiece BPE model.

Dynamic programming finds the token count of every prefix, character by
character. The last token of a prefix is the one piece that would stay as it is
when encoded together with the last token before it; the count is one more than
that of the prefix before this piece. So a text can be cut to a budget of tokens
without encoding it again.

A piece never has a space after another character, so a text falls into chunks,
each with its leading spaces, whose counts add up. Each distinct chunk is worked
out once, for as long as it is remembered.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from spendcurve.llm.bpe import merged

SPACE = "▁"
# Distinct chunks, pairs of tokens and endings that a Python worker remembers; so its memory is bounded.
KNOWN_CHUNKS, KNOWN_PAIRS, KNOWN_ENDINGS = 500_000, 500_000, 100_000


def read_pieces(model_file: str) -> dict[str, float]:
    """The ordinary pieces of a model, with the rank by which they are merged (lowest first)."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    pieces = {
        model.id_to_piece(i): -model.get_score(i)
        for i in range(model.get_piece_size()) if not any(is_special(i) for is_special in special)
    }
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        raise ValueError("the model has pieces that reach over a word's end")
    return pieces


class PrefixCounts:
    """Token counts of texts and their prefixes. Distinct chunks are counted once, as long as they are remembered."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.starts = {piece[:i] for piece in pieces for i in range(1, len(piece) + 1)}
        self.chunk_tokens = lru_cache(KNOWN_CHUNKS)(lambda chunk: self.inside(chunk)[-1])
        self.last_tokens = lru_cache(KNOWN_ENDINGS)(self.possible_tokens)
        self.follows: dict[tuple[str, str], bool] = {}

    def possible_tokens(self, ending: str, character: str) -> tuple[str, list[tuple[int, str, int]]]:
        """How a text goes on that ends with ``ending`` and gets one more character.

        Returns its new ending, the longest one that some piece starts with, and the
        pieces that may be its last token, each with its length and tokens. A character
        without a piece counts its bytes.
        """
        ending += character
        while len(ending) > 1 and ending not in self.starts:
            ending = ending[1:]
        endings = [ending[i:] for i in range(len(ending))]
        return ending, [
            (len(piece), piece, 1 if piece in self.pieces else len(piece.encode())) for piece in endings if piece in self.pieces or len(piece) == 1
        ]

    def stay_apart(self, last: str, piece: str) -> bool:
        """Whether ``last`` and ``piece`` stay two tokens when they are encoded together."""
        if len(self.follows) >= KNOWN_PAIRS:
            self.follows.clear()
        apart = self.follows[last, piece] = merged(last + piece, self.pieces) == [part for part in (last, piece) if part]
        return apart

    def inside(self, chunk: str) -> list[int]:
        """The tokens of a chunk's prefixes of 0, 1, ... characters."""
        counts, last, ending = [0], [""], ""
        last_tokens, follows = self.last_tokens, self.follows
        for character in chunk:
            ending, possible = last_tokens(ending, character)
            for length, piece, tokens in possible:
                before = last[-length]
                apart = follows.get((before, piece))
                if apart or apart is None and self.stay_apart(before, piece):
                    counts.append(counts[-length] + tokens)
                    last.append(piece)
                    break
        return counts

    def of_text(self, text: str, budget: int) -> tuple[int, int]:
        """The tokens of a text, and the characters of its longest prefix of at most ``budget`` tokens."""
        if not text:
            return 0, 0
        chunks = re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))
        ends = list(accumulate(map(self.chunk_tokens, chunks), initial=0))
        if ends[-1] <= budget:
            return ends[-1], len(text)
        cut = bisect_right(ends, budget) - 1
        inside = max(i for i, n in enumerate(self.inside(chunks[cut])) if ends[cut] + n <= budget)
        return ends[-1], max(0, sum(map(len, chunks[:cut])) + inside - 1)


def token_counts(spark: SparkSession, text: Column, pieces: dict[str, float], budget: int) -> Column:
    """A struct of n_tokens and fitting_chars, the longest prefix of at most ``budget`` tokens.

    Counts are those of the model's own library without begin and end tokens.
    A null or empty text has none.
    """
    shared = spark.sparkContext.broadcast(pieces)

    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prefixes = PrefixCounts(shared.value)
        for texts in batches:
            found = [prefixes.of_text(text.as_py() or "", budget) for text in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([n[i] for n in found], pa.int64()) for i in (0, 1)], ["n_tokens", "fitting_chars"]
            )

    return F.arrow_udf(counted, "n_tokens long, fitting_chars long")(text)
