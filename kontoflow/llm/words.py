"""Split many texts into words at once, and list each distinct word once.

The words of a block of texts are slices of one Arrow buffer, and Arrow finds
the distinct ones. What is costly about a word, such as encoding or hashing it,
is then done once per block, and the rest is array arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

#: Characters that are split together, give or take a text.
BLOCK_CHARS = 8_000_000


@dataclass
class Words:
    """Words in the order of the texts, each with the white space before it.

    ``ids`` are positions in ``distinct``; those of text ``i`` lie between
    ``bounds[i]`` and ``bounds[i + 1]``. White space that ends a text is a
    word of its own. All words together are the texts.
    """

    distinct: list[bytes]
    ids: np.ndarray
    bounds: np.ndarray


def text_blocks(texts: pd.Series) -> Iterator[pd.Series]:
    """The texts in order, in blocks of bounded size."""
    if len(texts):
        yield from (block for _, block in texts.groupby((texts.str.len().fillna(0).cumsum() // BLOCK_CHARS).to_numpy()))


def split_words(texts: pd.Series) -> Words:
    """Cut texts before ASCII white space that follows anything else. Null is an empty text."""
    column = pa.array(texts, pa.large_string(), from_pandas=True)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[: len(column) + 1]
    data = data or pa.py_buffer(b"")
    text = np.frombuffer(data, np.uint8)[: bounds[-1]]
    white = (text == 32) | (text - np.uint8(9) < 5)
    edge = np.zeros(len(text) + 1, bool)
    edge[1:-1] = white[1:] > white[:-1]
    edge[bounds] = True
    cuts = np.flatnonzero(edge)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), data])
    coded = words.dictionary_encode()
    return Words(coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(), np.searchsorted(cuts, bounds))
