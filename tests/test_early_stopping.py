import random
from foldwise.streaming.early_stopping import  standing, stream_early_stopping


def test_worked_examples():
    losses = dict(enumerate([0.9, 0.7, 0.8, 0.75, 0.6], 1))
    assert [standing(losses, p) for p in (0, 1, 3)] == [(3, 2, 0.7, True), (4, 2, 0.7, True), (None, 5, 0.6, False)]
    assert standing({2: 0.5, 3: None, 4: 0.5}, 1) == (4, 2, 0.5, False)
