"""Greedy relative Lempel-Ziv parsing of a block of words (Kuruppu, Puglisi and Zobel, 2010)."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate


def find_long_factors(
    block: bytes, references: Iterable[bytes], min_words: int
) -> Iterator[tuple[int, int]]:
    """Yield the word ranges of ``block`` that also occur in a reference or elsewhere in the block.

    Words must be separated by single spaces. At each word, the parser takes the longest factor of
    at least ``min_words`` words, or skips the word as a literal. A standard parser would resume at
    the end of the factor and miss repeats that span that boundary. This one resumes at the first
    window that crosses the boundary, so its factors cover every repeated window.
    """
    # Words never contain newlines, so this separator prevents matches from spanning two blocks.
    dictionary = b"\n".join(b" %b " % part for part in (block, *references))
    offsets = [0, *accumulate(len(word) + 1 for word in block.split())]

    def is_unique(start: int, end: int) -> bool:
        phrase_offset = offsets[start]
        phrase = dictionary[phrase_offset : offsets[end] + 1]
        return (
            dictionary.find(phrase, phrase_offset + 1) < 0
            and dictionary.find(phrase) == phrase_offset
        )

    start, num_words = 0, len(offsets) - 1
    while start + min_words <= num_words:
        if is_unique(start, start + min_words):
            start += 1
            continue
        candidate_ends = range(start + min_words + 1, num_words + 1)
        end = (
            start
            + min_words
            + bisect_left(candidate_ends, True, key=lambda end: is_unique(start, end))
        )
        yield start, end
        start = end - min_words + 1
