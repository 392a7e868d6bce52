"""Lexicon-and-rule sentiment score of cleaned text, as one expression.

Rules, applied per token of the cleaned text:

1. A token found in the lexicon, unless it is a booster or dampener, starts
   at its valence ``v``; other tokens add nothing.
2. For k = 1, 2, 3 the k-th preceding token, when it exists and is not a
   lexicon word, moves ``v`` away from zero by its boost (towards zero for a
   dampener) times 1, 0.95 or 0.9; a negator then multiplies ``v`` by -0.74.
3. With ``s`` the sum over all tokens, ``compound = round(s / sqrt(s² + 15), 4)``.

The words of many texts are scored together (see ``revue.functions.words``), so no
token is exploded and no shuffle or window sort is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revue.functions.binding import let
from revue.functions.words import valence_sum

DISTANCE_FACTORS = [1.0, 0.95, 0.9]
NEGATION_FACTOR = -0.74
NORMALIZATION_ALPHA = 15.0


def compound_score(cleaned: Column, valence: dict[str, float], boost: dict[str, float], negates: dict[str, bool]) -> Column:
    """Compound score in [-1, 1]; NULL text gives NULL.

    ``valence`` maps lexicon words to valence, ``boost`` maps modifier words
    to their boost and ``negates`` maps modifier words to their negation flag.
    """
    total = valence_sum(cleaned, valence, boost, negates, DISTANCE_FACTORS, NEGATION_FACTOR)
    return let(total, lambda s: F.round(s / F.sqrt(s * s + NORMALIZATION_ALPHA), 4))
