"""The arithmetic that runs inside a task."""

import tracemalloc

import numpy as np
import pytest

from loadcast.learning.descent import ShardTrainer, Optimizer, init_state
from loadcast.learning.network import FeedForward


def forward_with_dropout(network, parameters, inputs, masks):
    """The forward pass, with a dropped unit's outgoing weights set to zero."""
    layers = [
        (weights.copy(), bias) for weights, bias in network.unpack(parameters[None])
    ]
    for (weights, _), mask in zip(layers[1:], masks):
        weights *= mask.mT
    return network.predict(layers, inputs)[0]


def test_standard_network_has_one_bias_per_layer():
    network = FeedForward(10)
    layers = network.unpack(network.start(3, np.ones(10))[None])
    assert network.n_parameters == 84
    assert [bias.item() for _, bias in layers] == [0, 0, 1]
    assert all(np.abs(w).max() <= 2 * s for (w, _), s in zip(layers, (0.09, 0.08, 0.2)))


def test_no_unit_starts_dead_whatever_the_seed():
    network = FeedForward(10)
    typical = np.linspace(-1, 6, 10)
    for seed in range(50):
        signal = typical
        for weights, bias in network.unpack(network.start(seed, typical)[None]):
            signal = signal @ weights[0] + bias.item()
            assert (signal > 0).all()


def test_lane_is_not_affected_by_the_lanes_beside_it():
    rng = np.random.default_rng(1)
    network = FeedForward(3)
    shards = [rng.uniform(0, 5, (rows, 4)) for rows in (57, 9, 130, 50)]
    start = init_state(network.start(3, np.ones(3)))

    def trained(lanes: list[int]) -> np.ndarray:
        states = np.tile(start, (len(lanes), 1))
        for epoch in range(3):
            seeds = [(lane, epoch) for lane in lanes]
            ShardTrainer([shards[n] for n in lanes], 10).run_epoch(
                network, Optimizer(), states, seeds
            )
        return states

    together = trained([0, 1, 2, 3])
    assert together[:, -1].tolist() == [15, 0, 39, 15]
    assert np.array_equal(together, np.vstack([trained([lane]) for lane in range(4)]))


def test_an_epoch_takes_less_memory_than_its_shards():
    network = FeedForward(10)
    shards = np.random.default_rng(5).uniform(0, 5, (2, 20_000, 11))
    states = np.tile(init_state(network.start(3, np.ones(10))), (2, 1))
    tracemalloc.start()
    try:
        ShardTrainer(shards, 10).run_epoch(network, Optimizer(), states, [(0,), (1,)])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert states[:, -1].tolist() == [2000, 2000]
    assert peak < shards.nbytes / 2


def test_each_row_of_a_short_last_batch_teaches():
    network = FeedForward(3, dropout=())
    shard = np.random.default_rng(2).uniform(1, 5, (19, 4))

    def trained(rows: np.ndarray) -> np.ndarray:
        states = init_state(network.start(3, np.ones(3)))[None]
        ShardTrainer([rows], 10, short_last_batch=True).run_epoch(
            network, Optimizer(), states
        )
        return states

    assert not any(
        np.array_equal(trained(shard + row[:, None]), trained(shard))
        for row in np.eye(19)
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: FeedForward(3, activation="tanh"),
        lambda: FeedForward(3, dropout=(0.5, 0.5, 0.5)),
        lambda: FeedForward(3, dropout=(1.0,)),
        lambda: Optimizer("momentum"),
    ],
)
def test_unknown_options_are_refused(build):
    with pytest.raises(ValueError):
        build()
