"""Small made-up documents, odd ones among them."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, key string, doc string"
VOCABULARY = [a + b for a in ("ba", "ko", "li", "tur", "mes", "dan", "fi", "gro") for b in ("n", "ta", "rel", "s", "mi", "pod")]


def prose(seed, words):
    picked = random.Random(seed).choices(VOCABULARY, k=words)
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(picked))


def row(doc_id, text, lang="en", source="a"):
    return (doc_id, text, lang, source, None if text is None else len(text), 1, "k", "d")


def odd_documents():
    """Nulls in every column, empty, blank and long texts, ties and repeated rows."""
    same = prose(1, 60)
    rows = [row(i, prose(i, 40 + i), "en" if i % 3 else "de", "abc"[i % 3]) for i in range(10, 40)]
    rows += [row(1, same), row(1, same), row(2, same), row(3, same + " tail"), row(None, same), row(None, None),
             row(4, None), row(5, ""), row(6, " \t\n "), row(7, "one"), row(8, prose(8, 9000), None, None),
             row(9, "Line\n\nLine\nno end\n", "xx", ""), row(50, " Ünï ß 字 \U0001f600 <|endoftext|> o'clock 12x", "de", None),
             (None,) * 8]
    return rows
