import random

import pytest


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def prose(rng):
    """Invented prose: a function that gives n words of a made-up vocabulary."""
    def write(n, alphabet="abdelnorstu"):
        return " ".join("".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n))

    return write
