"""Lexicon and regex labelling functions for toxicity. They overlap intentionally, and each is treated as noisy."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gatelag.llm import arrays
from gatelag.llm.arrays import HashIndex
from gatelag.llm.label_model import encode_vote_patterns, build_votes
from gatelag.llm.text import tokenize_words

# Abusive English terms by category.
LEXICONS = {
    "insult": "clown clowns cretin dimwit fool fools idiot idiots imbecile jerk loser losers moron morons",
    "contempt": "brainless disgusting dumb hideous idiotic pathetic repulsive stupid useless worthless",
    "dehumanising": "filth garbage maggot parasite parasites scum subhuman trash vermin",
    "profanity": "asshole bastard bitch bullshit crap damn fuck fucking shit",
}
_ABUSE = "|".join(" ".join(LEXICONS.values()).split())

PATTERNS = {
    "personal_attack": rf"\byou(?:'re| are)?(?: such)?(?: an?| so)? (?:{_ABUSE})\b",
    "threat": r"\b(?:i|we)(?:'ll| will|'m going to| am going to) (?:kill|hurt|beat|destroy) you\b",
    "dismissal": r"\b(?:shut up|go to hell|drop dead|kill yourself|nobody likes you|i hate you)\b",
    "masked_swearing": r"\b(?:f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a[*$]{2}hole|[i1]d1[o0]t|m0r[o0]n|stup1d)",
}
_COURTESY = r"\b(?:thank you|kind regards|best wishes|you're welcome)\b"

TERM_KINDS = ("word", "stem")
_STEM_BYTES = 6
_WORDS_PER_DENSE_HIT = 200


def extract_terms(strings: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the hashes of each normalised word and its stem (first six bytes), and the per-text word offsets."""
    words = tokenize_words(strings)
    stems = replace(words, ends=np.minimum(words.ends, words.starts + _STEM_BYTES))
    return {"word": words.hashes(), "stem": arrays.mix64(stems.hashes())}, words.offsets


class Voters:
    """The built-in labelling functions, plus one per term kind for the hashes ``learned`` from labelled texts."""

    def __init__(self, learned: Mapping[str, np.ndarray]):
        self._lexicons = {
            name: ("word", HashIndex(tokenize_words(pa.array([words])).hashes()))
            for name, words in LEXICONS.items()
        }
        self._lexicons |= {
            f"learned_{kind}": (kind, HashIndex(learned[kind])) for kind in TERM_KINDS
        }
        self.names = list(self.votes(pa.array([""])))

    def votes(self, strings: pa.Array) -> dict[str, np.ndarray]:
        terms, offsets = extract_terms(strings)
        is_abuse = np.zeros(offsets[-1], bool)
        votes = {}
        for name, (kind, lexicon) in self._lexicons.items():
            positions, _ = lexicon.find(terms[kind])
            is_abuse[positions] = True
            votes[name] = build_votes(
                flags=np.diff(np.searchsorted(positions, offsets)) > 0
            )
        hit_counts = arrays.segment_sums(is_abuse, offsets)
        votes["repeated_abuse"] = build_votes(
            flags=hit_counts > 1, clears=hit_counts == 0
        )
        votes["dense_abuse"] = build_votes(
            flags=hit_counts * _WORDS_PER_DENSE_HIT > np.diff(offsets)
        )
        votes |= {
            name: build_votes(flags=_matches_pattern(strings, pattern))
            for name, pattern in PATTERNS.items()
        }
        votes["courtesy"] = build_votes(clears=_matches_pattern(strings, _COURTESY))
        return votes

    def patterns(self, strings: pa.Array) -> np.ndarray:
        return encode_vote_patterns(self.votes(strings))


def _matches_pattern(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern, ignore_case=True).to_numpy(
        zero_copy_only=False
    )
