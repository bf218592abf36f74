"""Made-up texts and plain-Python word rules that the corpus tests compare with."""

import random
import re

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti") for b in ("dor", "fen", "gal", "hin", "jum", "ket", "lor", "mas")]


def words(text):
    return WORD.findall(text or "")


def lower(text):
    """A-Z in lower case and nothing else."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sentence(rng, n):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


def document_rows(texts, source="s", lang="en"):
    return [(k, t, lang, source, None if t is None else len(t)) for k, t in enumerate(texts)]


#: Texts at the edges: none, empty, blank, one word, only signs, other white space, other scripts.
ODD_TEXTS = [None, "", " \n\t ", "word", "?!", "a\u00a0b\x0bc\x1cd", "слово и дело", "𝒳 😀 y", "\n\nend", "x " * 5000]


def shuffled(items, seed=1):
    items = list(items)
    random.Random(seed).shuffle(items)
    return items
