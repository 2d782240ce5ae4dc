"""Toxicity scoring with weak supervision (Ratner et al., 2016).

Combines labeling functions (voters), a label model and a linear classifier.
"""

from tallyhouse.llm.toxicity.classifier import (
    ToxicityClassifier,
    fit_toxicity_classifier,
)
from tallyhouse.llm.toxicity.voters import VOTERS, LexiconVoter, PatternVoter

__all__ = [
    "VOTERS",
    "LexiconVoter",
    "PatternVoter",
    "ToxicityClassifier",
    "fit_toxicity_classifier",
]
