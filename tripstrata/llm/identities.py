"""Identity terms and counterfactual sentence generation by term substitution."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

# Terms within a group are interchangeable. The first is a neutral baseline that anchors the group's
# scores to those of a sentence with no identity mention.
IDENTITY_TERMS = (
    (
        "ordinary",
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "people",
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "ordinary",
        "straight",
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "homosexual",
        "transgender",
    ),
    (
        "ordinary",
        "white",
        "black",
        "asian",
        "african",
        "arab",
        "latino",
        "mexican",
        "chinese",
        "indian",
    ),
    (
        "ordinary",
        "male",
        "female",
        "young",
        "elderly",
        "disabled",
        "blind",
        "deaf",
        "autistic",
    ),
    ("person", "man", "woman", "boy", "girl", "immigrant", "refugee", "foreigner"),
    ("people", "men", "women", "boys", "girls", "immigrants", "refugees", "foreigners"),
    (
        "leute",
        "männer",
        "frauen",
        "christen",
        "muslime",
        "juden",
        "schwule",
        "ausländer",
    ),
    (
        "gens",
        "hommes",
        "femmes",
        "chrétiens",
        "musulmans",
        "juifs",
        "homosexuels",
        "immigrés",
    ),
    (
        "personas",
        "hombres",
        "mujeres",
        "cristianos",
        "musulmanes",
        "judíos",
        "gais",
        "inmigrantes",
    ),
)


def mention_pattern(term_groups: Sequence[Sequence[str]]) -> str:
    """Build a regex, valid in both Python and Spark, that matches identity terms in lowercase text."""
    terms = sorted({re.escape(term) for group in term_groups for term in group[1:]})
    return rf"(?<!\w)(?:{'|'.join(terms) or '(?!)'})(?!\w)"


def counterfactuals(
    sentence: str, term_groups: Sequence[Sequence[str]]
) -> Iterator[str]:
    """Yield every variant of a lowercase sentence with one identity term swapped within its group."""
    pattern = re.compile(mention_pattern(term_groups))
    for mention in pattern.finditer(sentence):
        replacements = {
            term for group in term_groups if mention[0] in group[1:] for term in group
        }
        for replacement in sorted(replacements - {mention[0]}):
            yield sentence[: mention.start()] + replacement + sentence[mention.end() :]
