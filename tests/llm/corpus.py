"""Synthetic corpus helpers and reference implementations of the operators."""

import re
from fractions import Fraction

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"


def documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))


def prose(rng, length, vocabulary=5000):
    """Generate a list of random synthetic words."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def replace_random_words(rng, words, n_edits):
    """Return a copy of ``words`` with ``n_edits`` random substitutions."""
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return words


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text, shingle_size):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def all_pairs_join(texts, shingle_size, threshold):
    """Compute each text's ID, shingle count, connected component and link count by brute force."""
    sets = [shingle_set(text, shingle_size) for text in texts]
    min_jaccard = Fraction(str(threshold))
    neighbours = [
        [
            j
            for j, b in enumerate(sets)
            if i != j and a and len(a & b) >= min_jaccard * len(a | b)
        ]
        for i, a in enumerate(sets)
    ]
    component = {}
    for root in range(len(sets)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component:
                component[node] = root
                stack += neighbours[node]
    return [
        (i, len(sets[i]), component[i], len(neighbours[i])) for i in range(len(sets))
    ]
