"""Builders for small test corpora. All text is synthetic, including the low-quality and toxic examples."""

import random

from panelworks.llm.queries import DOCUMENTS

SYLLABLES = "ka lo mi ren tu sha vel or né bis dra fu gon hil ja".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO",
    "a b c a b c a b c",
    "same\nsame\n \n \nsame\r\nsame",
    "naïve ÉCOLE 中文 😀 a\xa0b x\x00y x\x00 x",
    "#*$%&|<> <|endoftext|> <s> ▁ ▁x",
    "w" * 70_000,
    "abcdefgh12345678 12345678abcdefgh abcdefgh12345678 " * 3,
]


def prose(seed, words=120):
    rng, parts = random.Random(seed), []
    for index in range(words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        parts.append(word.capitalize() if index % 11 == 0 else word)
        parts.append(".\n" if index % 33 == 32 else ". " if index % 11 == 10 else " ")
    return "".join(parts).strip()


def junk(seed):
    words = prose(seed).split()
    return [
        " ".join(f"{word}$$$" for word in words),
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words[:30] * 4),
        " ".join(words[:1] * 120),
    ][seed % 4]


def mutate_text(text, n_replacements, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"x{rng.random()}"
    return " ".join(words)


def documents(spark, texts, sources=("web",)):
    rows = [
        (n, text, None, sources[n % len(sources)], text and len(text) or None)
        for n, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS.schema).coalesce(2)


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}
