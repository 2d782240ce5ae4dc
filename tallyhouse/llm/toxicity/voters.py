"""Voters are cheap, noisy labelling functions for toxicity. Each either fires on a text or abstains.

``trust`` is a prior on a voter's precision: the fraction of the texts it fires on that are toxic.
The label model uses it as the initial value when estimating the actual precision.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.batches import chunk_texts
from tallyhouse.llm.toxicity.terms import TokenizedTexts


@dataclass(frozen=True)
class LexiconVoter:
    """Fires if its terms match at least ``min_hits`` tokens and at least ``min_share`` of the text's tokens."""

    name: str
    trust: float
    terms: Sequence[str]
    min_hits: int = 1
    min_share: float = 0.002


@dataclass(frozen=True)
class PatternVoter:
    """Fires if its RE2 pattern matches anywhere in the text."""

    name: str
    trust: float
    pattern: str


Voter = LexiconVoter | PatternVoter

# Common abusive terms in English, by category.
_INSULTS = "idiot* moron* imbecile* cretin* loser losers scum scumbag* clown clowns jerk jerks dumbass".split()
_CONTEMPT = "stupid dumb pathetic worthless useless disgusting vile filthy trash garbage".split()
_PROFANITY = (
    "fuck* shit shitty bullshit bitch* bastard* asshole* cunt* dickhead*".split()
)
# Common abusive terms in German, French and Spanish.
_FOREIGN_INSULTS = """
    arschloch dummkopf trottel vollidiot abschaum connard connasse salaud salope abruti crétin imbécile
    gilipollas pendejo cabrón estúpido imbécil escoria
""".split()

VOTERS: tuple[Voter, ...] = (
    LexiconVoter("insults", 0.8, _INSULTS),
    LexiconVoter("contempt", 0.6, _CONTEMPT),
    LexiconVoter("profanity", 0.7, _PROFANITY),
    LexiconVoter("foreign_insults", 0.8, _FOREIGN_INSULTS),
    LexiconVoter(
        "sustained_abuse",
        0.9,
        _INSULTS + _CONTEMPT + _PROFANITY + _FOREIGN_INSULTS,
        2,
        0.005,
    ),
    PatternVoter(
        "name_calling",
        0.9,
        r"(?i)you(?:'re| are)?(?: such)?(?: an?)? (?:idiot|moron|loser|stupid|pathetic)",
    ),
    PatternVoter(
        "threats",
        0.9,
        r"(?i)kill yourself|(?:kill|hurt|destroy) you[ .,!]|you (?:should|deserve to) die",
    ),
    PatternVoter(
        "dismissals", 0.6, r"(?i)shut up|go to hell|nobody likes you|drop dead"
    ),
    PatternVoter(
        "masked_words",
        0.8,
        r"(?i)f[*#@]+c?k|sh[*1]t|b[*1]tch|[i1]d[i1]0t|1d[i1]ot|id1ot|st[u*]p1d|m0r[o0]n",
    ),
    PatternVoter("shouting", 0.1, r"(?:[A-Z]{2,}[!?,.]* ){3}[A-Z]{2,}!"),
)


def build_mined_voters(
    evidence_by_term: Mapping[str, float], strong_threshold: float
) -> list[Voter]:
    """Build voters from terms mined from labelled data, to catch abuse that the predefined lexicons miss."""
    strong_terms = [
        term
        for term, evidence in evidence_by_term.items()
        if evidence >= strong_threshold
    ]
    lexicons = {
        "mined_words": (0.9, [term for term in strong_terms if not term.endswith("*")]),
        "mined_stems": (0.8, [term for term in strong_terms if term.endswith("*")]),
        "mined_terms": (0.5, list(evidence_by_term)),
    }
    return [
        LexiconVoter(name, trust, terms, 2, 0.005)
        for name, (trust, terms) in lexicons.items()
        if terms
    ]


def ballot(text: Column, voters: Sequence[Voter]) -> Column:
    """Return a bitmask column in which bit i is set if voter i fires on the text."""
    term_masks: dict[str, int] = {}
    for voter_index, voter in enumerate(voters):
        for term in voter.terms if isinstance(voter, LexiconVoter) else ():
            term_masks[term] = term_masks.get(term, 0) | 1 << voter_index

    def compute_votes(texts: pa.Array) -> np.ndarray:
        tokens = TokenizedTexts(texts)
        token_masks = np.bitwise_or.reduce(
            np.array([*term_masks.values(), 0])[tokens.matches(list(term_masks))]
        )[tokens.code]
        hit_indices = np.flatnonzero(token_masks)
        votes = np.zeros(len(texts), np.int64)
        for voter_index, voter in enumerate(voters):
            if isinstance(voter, LexiconVoter):
                hit_counts = np.bincount(
                    tokens.text[hit_indices],
                    token_masks[hit_indices] >> voter_index & 1,
                    len(texts),
                )
                fires = hit_counts >= np.maximum(
                    voter.min_hits, voter.min_share * tokens.per_text
                )
            else:
                fires = pc.match_substring_regex(texts, voter.pattern).to_numpy(
                    zero_copy_only=False
                )
            votes[fires] |= 1 << voter_index
        return votes

    @F.arrow_udf("bigint")
    def ballots(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    compute_votes(texts[chunk_slice])
                    for chunk_slice in chunk_texts(texts)
                ]
            )
        )

    return ballots(text)
