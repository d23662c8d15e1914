"""Small synthetic corpora and helpers for the tests."""

import random

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "  leading and trailing   \n\n",
    "it's   they'll\tI'M 'tis 12345 3.14 a\u00a0b  \u00a0 c \u2003d \u3000\u3000e \x1c f\x85g",
    "Ünïcödé İstanbul ΣΊΣΥΦΟΣ straße 你好，世界。こんにちは、 🙂🙂 e\u0301",
    "a <|endoftext|> b\x00c \uffff",
    "x\n \ny \n\n  z ",
    "!!! ??? ---",
]


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(_generate_word(rng.randrange(vocab_size)) for _ in range(num_words))


def _generate_word(word_id: int) -> str:
    return "".join(
        random.Random(word_id).choices("abcdefghijklmnopqrstuvwxyz", k=2 + word_id % 7)
    )


def add_typos(text: str, num_typos: int, seed: int) -> str:
    """Return ``text`` with ``num_typos`` randomly chosen characters replaced."""
    rng, characters = random.Random(seed), list(text)
    for position in rng.sample(range(len(text)), num_typos):
        characters[position] = rng.choice("qxz")
    return "".join(characters)


def assign_ids(texts: list, first: int = 0, step: int = 1) -> list[tuple]:
    return [(first + step * i, text) for i, text in enumerate(texts)]


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours = {node: [] for node in nodes}
    component_ids = {}
    for left, right in edges:
        neighbours[left].append(right)
        neighbours[right].append(left)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def remove_spans(text: str, spans) -> str:
    removed_positions = {
        position for start, end in spans for position in range(start, end)
    }
    return "".join(
        character
        for position, character in enumerate(text)
        if position not in removed_positions
    )
