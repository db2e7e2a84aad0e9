"""Small made-up texts shared by the tests of the text operators."""

from __future__ import annotations

import random

import pytest

from sparkelt.llm.scratch import prepare


@pytest.fixture(scope="session")
def session(spark):
    return prepare(spark)


@pytest.fixture(scope="session")
def texts() -> list[str]:
    """Made-up texts: unrelated ones, copies, near copies of one, odd ones."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeilnorstu") for _ in range(rng.randint(2, 7)))
    out = [" ".join(word() for _ in range(rng.randint(20, 120))) for _ in range(40)]
    base = [word() for _ in range(150)]
    for _ in range(30):
        near = list(base)
        for _ in range(rng.randint(0, 4)):
            near[rng.randrange(150)] = word()
        out.append(" ".join(near))
    return [*out, out[0], out[0].upper(), "", " ", "one two", "ONE  two", "three", " ".join(base * 60)]
