"""A small causal self-attention network in NumPy, with backpropagation.

A sequence is split into blocks of ``stride`` tokens, and a window is a block plus the preceding one. Only the second
half of a window is predicted, so every token is scored once, with up to ``2 * stride`` tokens of context.

The output is a hierarchical softmax (Morin and Bengio, 2005): it predicts the token's class, then the branch at each
internal node (``fork``) of that class's binary tree down to the token. All predictions use the hidden state.
"""

import math
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np

from storepulse.llm.arrays import RaggedArray, lengths_to_offsets

# Reserved input symbols. Regular token symbols start at FIRST_TOKEN.
PADDING, START, FIRST_TOKEN = 0, 1, 2

# Windows per batch. The scoring batch size only affects speed.
_SCORING_BATCH_SIZE = 256
_TRAINING_BATCH_SIZE = 64
_MAX_LOGIT = 40.0
_ADAM_BETAS = (0.9, 0.99)

# BLAS multiplies this many rows by a layer's weights without copying. Larger inputs would be copied first.
_ROWS_PER_MATMUL = 256

# Gather rows in chunks of this size so they are still in the CPU cache when used.
_ROWS_PER_LOOKUP = 1024
_CACHE_LINE_BYTES = 64


class Windows(NamedTuple):
    """Input symbols per window, plus the target classes, target symbols and non-padding mask for its second half.

    ``paths`` has one row per symbol: the branches from its class root to its leaf, encoded as ``2 * node + side``.
    """

    symbols: np.ndarray
    targets: np.ndarray
    leaves: np.ndarray
    scored: np.ndarray
    paths: RaggedArray

    def take(self, rows: np.ndarray | slice) -> "Windows":
        """Return the windows at the given rows."""
        return Windows(
            self.symbols[rows],
            self.targets[rows],
            self.leaves[rows],
            self.scored[rows],
            self.paths,
        )


class _ParameterTables(NamedTuple):
    """Weights grouped into rows that are updated as a unit: one per symbol for embeddings and nodes, otherwise one.

    With multiple network replicas, each row is stored once per replica, consecutively.
    """

    embedding: np.ndarray
    query: np.ndarray
    distance_bias: np.ndarray
    layers: np.ndarray
    forks: np.ndarray
    fork_bias: np.ndarray


@dataclass(frozen=True)
class AttentionNetwork:
    """Embeddings, one masked attention head with a relative position bias, a feed-forward layer and a softmax.

    With a single head, the key and value projections compose with the adjacent matrices, so they are folded into the
    query and feed-forward weights. All weights are stored in one flat vector.
    """

    symbols: int
    classes: int = 64
    width: int = 16
    hidden: int = 32
    stride: int = 16

    def windows(
        self,
        symbols: RaggedArray,
        classes: np.ndarray,
        paths: RaggedArray | None = None,
    ) -> Windows:
        """Split non-empty sequences into windows in which each token is predicted from the preceding symbols.

        If ``paths`` is omitted, each class is assumed to have a single member.
        """
        if paths is None:
            paths = RaggedArray.from_lengths(
                np.empty(0, np.intp), np.zeros(self.symbols, np.intp)
            )
        block_offsets = lengths_to_offsets(-(-symbols.lengths // self.stride))
        scored = np.ones((block_offsets[-1], self.stride), bool)
        scored[block_offsets[1:] - 1] = (
            np.arange(self.stride) <= (symbols.lengths[:, None] - 1) % self.stride
        )
        previous = np.roll(symbols.values, 1)
        previous[symbols.offsets[:-1]] = START

        def to_blocks(values: np.ndarray) -> np.ndarray:
            padded = np.zeros(scored.shape, values.dtype)
            padded[scored] = values
            return padded

        blocks = to_blocks(previous)
        context = np.roll(blocks, 1, axis=0)
        context[block_offsets[:-1]] = PADDING
        return Windows(
            np.hstack([context, blocks]),
            to_blocks(classes),
            to_blocks(symbols.values),
            scored,
            paths,
        )

    def initial_weights(
        self, class_priors: np.ndarray, branch_odds: np.ndarray | float = 1.0
    ) -> np.ndarray:
        """Return random weights that predict exactly the given class priors and odds of branch 1 in any context."""
        weights = np.zeros(_size(self._table_shapes()), np.float32)
        tables = self._tables(weights)
        rng = np.random.default_rng(0)
        layers = self._layers(tables, range(1))
        tables.embedding[:] = rng.normal(0, 0.3, tables.embedding.shape)
        for matrix in (layers.query, layers.feed_forward[..., :-1, :]):
            matrix[:] = rng.normal(0, self.width**-0.5, matrix.shape)
        layers.distance_bias[:] = -np.log1p(np.arange(2 * self.stride))
        layers.output_bias[:] = np.log(class_priors)
        tables.fork_bias[:, 0] = np.log(branch_odds)
        return weights

    def log_probabilities(self, weights: np.ndarray, windows: Windows) -> np.ndarray:
        """Return the natural log probability of each token, in input order."""
        get_workspace = lru_cache(1)(
            partial(self._workspace, self._tables(weights), range(1))
        )
        result = np.empty(windows.targets.shape, np.float32)
        for start in range(0, len(result), _SCORING_BATCH_SIZE):
            rows = slice(start, start + _SCORING_BATCH_SIZE)
            result[rows] = (
                get_workspace(len(result[rows]))
                .logs(windows.take(rows))
                .reshape(-1, self.stride)
            )
        return result[windows.scored]

    def train(
        self, weights: np.ndarray, windows: Windows, learning_rate: float, seed: int
    ) -> np.ndarray:
        """Return the weights after one epoch of Adam over the shuffled windows.

        A step updates only the embeddings and nodes its batch uses, so its cost does not grow with the vocabulary.
        """
        return next(self.train_copies(weights, {seed: windows}, learning_rate))

    def train_copies(
        self,
        weights: np.ndarray,
        windows_by_seed: Mapping[int, Windows],
        learning_rate: float,
    ) -> Iterator[np.ndarray]:
        """Yield the result of :meth:`train` for each seed and its windows, which must all have the same ``paths``.

        Replicas train independently. They only share each step's NumPy calls, which amortises the call overhead.
        """
        # Sort by dataset size, descending, so the replicas with batches remaining always form a prefix.
        seeds = sorted(
            windows_by_seed, key=lambda seed: -len(windows_by_seed[seed].symbols)
        )
        tables = _ParameterTables(
            *(_replicate_table(table, len(seeds)) for table in self._tables(weights))
        )
        optimizers = [_AdamOptimizer(table, learning_rate) for table in tables]
        get_workspace = lru_cache(1)(partial(self._workspace, tables))
        for step, replicas, batch in _iter_training_batches(
            {seed: windows_by_seed[seed] for seed in seeds}
        ):
            workspace = get_workspace(replicas, len(batch.symbols) // len(replicas))
            for optimizer, (rows, grad) in zip(optimizers, workspace.slopes(batch)):
                optimizer.step(step, rows, grad, workspace.spare(*[grad.shape] * 3))
        for replica in map(seeds.index, windows_by_seed):
            yield np.concatenate(
                [table[replica :: len(seeds)] for table in tables], axis=None
            )

    def gradient(self, weights: np.ndarray, windows: Windows) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood of the scored tokens."""
        sparse_grads = self._workspace(
            self._tables(weights), range(1), len(windows.symbols)
        ).slopes(windows)
        gradient = np.zeros_like(weights)
        for table, (rows, grad) in zip(self._tables(gradient), sparse_grads):
            table[rows] = grad
        return gradient

    def _workspace(
        self, tables: _ParameterTables, replicas: range, size: int
    ) -> "_Workspace":
        return _Workspace(self, tables, self._layers(tables, replicas), replicas, size)

    def _layer_shapes(self) -> dict[str, tuple[int, ...]]:
        return {
            # Row order: token weights, context weights, bias.
            "feed_forward": (2 * self.width + 1, self.hidden),
            "output": (self.hidden, self.classes),
            "output_bias": (1, self.classes),
        }

    def _table_shapes(self) -> list[tuple[int, int]]:
        shared = [
            (1, size)
            for size in (
                self.width**2,
                2 * self.stride,
                _size(self._layer_shapes().values()),
            )
        ]
        return [
            (self.symbols, self.width),
            *shared,
            (self.symbols, self.hidden),
            (self.symbols, 1),
        ]

    def _layers(self, tables: _ParameterTables, replicas: range) -> SimpleNamespace:
        """Return views of the weights shared by all symbols, with leading replica and broadcast axes."""
        rows = np.s_[replicas.start : replicas.stop, None]
        shapes = self._layer_shapes()
        return SimpleNamespace(
            query=tables.query[rows].reshape(-1, 1, self.width, self.width),
            distance_bias=tables.distance_bias[rows],
            **dict(
                zip(shapes, _split_into_views(tables.layers[rows], shapes.values()))
            ),
        )

    def _tables(self, weights: np.ndarray) -> _ParameterTables:
        return _ParameterTables(*_split_into_views(weights, self._table_shapes()))


class _Workspace:
    """Runs batches of ``size`` windows per network replica, reusing the same buffers for every batch."""

    def __init__(
        self,
        network: AttentionNetwork,
        tables: _ParameterTables,
        layers: SimpleNamespace,
        replicas: range,
        size: int,
    ):
        stride = network.stride
        width = network.width
        n_replicas = len(replicas)
        alloc = partial(_aligned_zeros, dtype=tables.layers.dtype)
        self._network = network
        self._tables = tables
        self._layers = layers
        self._spare = alloc(0)

        # Arrays with one row per predicted token are viewed by window, or in chunks for matmuls with the weights.
        chunk_rows = (
            _ROWS_PER_MATMUL if size * stride % _ROWS_PER_MATMUL == 0 else size * stride
        )
        self._by_window = (n_replicas, size, stride, -1)
        self._chunks = (n_replicas, size * stride // chunk_rows, chunk_rows)
        self._copies = np.array(replicas)
        self._copy_of_token = np.repeat(replicas, size * stride)
        self._first_classes = np.arange(n_replicas * size * stride) * network.classes

        self._embedded = alloc(n_replicas, size, 2 * stride, width)
        self._keys = alloc(n_replicas, size, width, 2 * stride)
        self._queries = alloc(*self._chunks, width)
        self._attention = alloc(n_replicas, size, stride, 2 * stride)
        self._tokens, self._context = alloc(*self._chunks, width), alloc(
            *self._chunks, width
        )
        self._hidden, self._d_hidden = alloc(*self._chunks, network.hidden), alloc(
            *self._chunks, network.hidden
        )
        # NumPy compares against an array of zeros faster than against a scalar zero.
        self._zeros = alloc(chunk_rows, network.hidden)

        distances = np.arange(stride, 2 * stride)[:, None] - np.arange(2 * stride)
        self._distances = np.maximum(distances, 0)
        self._in_past = distances >= 0

    def spare(self, *shapes: tuple[int, ...]) -> list[np.ndarray]:
        """Return scratch buffers for intermediate results. The next call reuses the same memory."""
        offsets = list(accumulate(map(math.prod, shapes), initial=0))
        if offsets[-1] > len(self._spare):
            self._spare = _aligned_zeros(
                offsets[-1] + offsets[-1] // 16, dtype=self._spare.dtype
            )
        return [
            self._spare[start:end].reshape(shape)
            for start, end, shape in zip(offsets, offsets[1:], shapes)
        ]

    def logs(self, windows: Windows) -> np.ndarray:
        """Return the log probability at every predicted position, including padding."""
        self._forward(windows.symbols)
        exp_logits, target_indices = self._class_odds(windows)
        class_log_probs = np.log(
            exp_logits.take(target_indices) / _row_sums(exp_logits).ravel()
        )
        nodes = self._descend(windows)
        return class_log_probs - np.bincount(
            nodes.owners, np.log1p(nodes.odds_against), len(class_log_probs)
        )

    def slopes(self, windows: Windows) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return a sparse gradient per table: the row indices the windows use and the gradient for those rows."""
        n_replicas = len(self._copies)
        token_counts = np.array(
            [
                np.count_nonzero(scored)
                for scored in windows.scored.reshape(n_replicas, -1)
            ]
        )

        embedding_rows, inverse = _unique_with_inverse(
            self._forward(windows.symbols).ravel()
        )
        node_rows, d_nodes, d_node_bias, d_hidden = self._fork_slopes(
            windows, token_counts
        )
        d_output, d_output_bias, d_hidden_from_class = self._class_slopes(
            windows, token_counts
        )
        d_hidden += d_hidden_from_class
        d_hidden *= self._hidden > 0
        d_feed_forward = (
            _sum_outer_products(self._tokens, d_hidden),
            _sum_outer_products(self._context, d_hidden),
            _column_sums(d_hidden),
        )
        d_query, d_distance_bias, d_embedded = self._attention_slopes(d_hidden)
        d_embedding = np.zeros(
            (len(embedding_rows), self._network.width), d_embedded.dtype
        )
        return [
            (
                embedding_rows,
                _scatter_add_rows(
                    d_embedding,
                    inverse,
                    lambda chunk: _flatten_to_rows(d_embedded)[chunk],
                ),
            ),
            (self._copies, d_query),
            (self._copies, d_distance_bias),
            (
                self._copies,
                np.concatenate([*d_feed_forward, d_output, d_output_bias], axis=1),
            ),
            (node_rows, d_nodes),
            (node_rows, d_node_bias),
        ]

    def _forward(self, symbols: np.ndarray) -> np.ndarray:
        """Run the forward pass up to the hidden states and return the indices of the embedding rows read."""
        layers = self._layers
        stride = self._network.stride
        by_window = self._by_window
        embedded = self._embedded
        keys = self._keys
        attention = self._attention
        hidden = self._hidden
        symbols = symbols.reshape(embedded.shape[:-1])
        rows = symbols * np.intp(len(self._tables.layers)) + self._copies[:, None, None]
        _take_rows(self._tables.embedding, rows, embedded)
        self._tokens.reshape(by_window)[:], keys[:] = (
            embedded[..., stride:, :],
            embedded.mT,
        )
        queries = np.matmul(self._tokens, layers.query, out=self._queries).reshape(
            by_window
        )

        # Apply the causal and padding masks by zeroing the unnormalised attention weights.
        _clipped_exp(np.matmul(queries, keys, out=attention))
        attention *= (
            np.exp(layers.distance_bias).take(self._distances, axis=-1) * self._in_past
        )
        attention[symbols[..., 0] == PADDING, :, :stride] = 0
        attention /= _row_sums(attention)
        np.matmul(attention, embedded, out=self._context.reshape(by_window))

        width, (projected_context,) = self._network.width, self.spare(hidden.shape)
        np.matmul(self._tokens, layers.feed_forward[..., :width, :], out=hidden)
        hidden += np.matmul(
            self._context, layers.feed_forward[..., width:-1, :], out=projected_context
        )
        _add_bias(hidden, layers.feed_forward[..., -1:, :])
        np.maximum(hidden, self._zeros, out=hidden)
        return rows

    def _class_odds(self, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's exponentiated class logits and the flat index of its target class."""
        (logits,) = self.spare((*self._chunks, self._network.classes))
        _add_bias(
            np.matmul(self._hidden, self._layers.output, out=logits),
            self._layers.output_bias,
        )
        return _clipped_exp(logits), self._first_classes + windows.targets.ravel()

    def _class_slopes(
        self, windows: Windows, token_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the class loss gradients for the output weights, the output bias and the hidden states."""
        d_logits, target_indices = self._class_odds(windows)
        d_logits /= _row_sums(d_logits)
        d_logits.ravel()[target_indices] -= 1
        for replica_grad, count in zip(d_logits, token_counts.tolist()):
            replica_grad *= 1 / count
        _flatten_to_rows(d_logits)[~windows.scored.ravel()] = 0
        d_hidden = _matmul_transposed(d_logits, self._layers.output)
        return (
            _sum_outer_products(self._hidden, d_logits),
            _column_sums(d_logits),
            d_hidden,
        )

    def _descend(self, windows: Windows) -> SimpleNamespace:
        """Return every internal node on the paths to the target tokens, with the odds against the branch taken."""
        tables = self._tables
        paths = windows.paths
        leaves = windows.leaves.ravel().astype(np.intp)
        lengths = paths.lengths.take(leaves)
        token_indices = np.arange(len(leaves)).repeat(lengths)
        ends = lengths.cumsum()
        branches = paths.values.take(
            (paths.offsets[1:].take(leaves) - ends).take(token_indices)
            + np.arange(len(token_indices))
        )
        rows = (branches >> 1).astype(np.intp)
        signs = (1 - 2 * (branches & 1)).astype(tables.forks.dtype)
        if len(tables.layers) > 1:
            rows = rows * len(tables.layers) + self._copy_of_token.take(token_indices)
        logits = tables.fork_bias.take(rows)
        hidden = _flatten_to_rows(self._hidden)
        for chunk in _iter_lookup_slices(len(rows)):
            vectors = tables.forks.take(rows[chunk], axis=0)
            logits[chunk] += np.einsum(
                "ij,ij->i", vectors, hidden.take(token_indices[chunk], axis=0)
            )
        return SimpleNamespace(
            rows=rows,
            owners=token_indices,
            lengths=lengths,
            ends=ends,
            signs=signs,
            odds_against=_clipped_exp(signs * logits),
        )

    def _fork_slopes(
        self, windows: Windows, token_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the visited nodes and the branch loss gradients for their vectors, biases and the hidden states."""
        nodes = self._descend(windows)
        d_logits = nodes.signs * nodes.odds_against / (1 + nodes.odds_against)
        d_logits /= (
            token_counts.astype(d_logits.dtype)
            .repeat(windows.scored.size // len(token_counts))
            .take(nodes.owners)
        )

        def scale_by_grad(
            table: np.ndarray, rows: np.ndarray, chunk: np.ndarray | slice
        ) -> np.ndarray:
            values = table.take(rows[chunk], axis=0)
            return np.multiply(values, d_logits[chunk][:, None], out=values)

        get_node_grads = partial(
            scale_by_grad, _flatten_to_rows(self._hidden), nodes.owners
        )
        get_hidden_grads = partial(scale_by_grad, self._tables.forks, nodes.rows)
        node_rows, inverse = _unique_with_inverse(nodes.rows)
        d_vectors = _scatter_add_rows(
            np.zeros((len(node_rows), self._network.hidden), d_logits.dtype),
            inverse,
            get_node_grads,
        )
        d_hidden = _segment_sum(
            get_hidden_grads, nodes.ends - nodes.lengths, nodes.lengths, self._d_hidden
        )
        return (
            node_rows,
            d_vectors,
            np.bincount(inverse, d_logits).astype(d_logits.dtype)[:, None],
            d_hidden,
        )

    def _attention_slopes(self, d_hidden: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the gradients for the query weights, distance bias and embedded windows, overwriting the latter."""
        layers = self._layers
        width = self._network.width
        stride = self._network.stride
        by_window = self._by_window
        attention = self._attention
        embedded = self._embedded
        queries = self._queries
        d_scores, weighted, d_queries, d_tokens, d_context = self.spare(
            *[attention.shape] * 2, *[queries.shape] * 3
        )
        _matmul_transposed(d_hidden, layers.feed_forward[..., :width, :], d_tokens)
        _matmul_transposed(d_hidden, layers.feed_forward[..., width:-1, :], d_context)

        np.matmul(d_context.reshape(by_window), self._keys, out=d_scores)
        d_scores -= _row_sums(np.multiply(d_scores, attention, out=weighted))
        d_scores *= attention
        position_sums = _column_sums(d_scores.reshape(*d_scores.shape[:2], -1))
        d_distance_bias = np.array(
            [np.bincount(self._distances.ravel(), sums) for sums in position_sums]
        )
        np.matmul(d_scores, embedded, out=d_queries.reshape(by_window))

        d_embedded = np.matmul(attention.mT, d_context.reshape(by_window), out=embedded)
        d_embedded += np.matmul(
            d_scores.mT,
            queries.reshape(by_window),
            out=self._keys.reshape(embedded.shape),
        )
        d_tokens += _matmul_transposed(d_queries, layers.query, d_context)
        d_embedded[..., stride:, :] += d_tokens.reshape(by_window)
        return _sum_outer_products(self._tokens, d_queries), d_distance_bias, d_embedded


class _AdamOptimizer:
    """Sparse Adam: updates table rows in place and tracks the first and second moments of their gradients."""

    def __init__(self, table: np.ndarray, learning_rate: float):
        self._state = [
            _as_row_records(array)
            for array in (table, *_aligned_zeros(2, *table.shape, dtype=table.dtype))
        ]
        self._learning_rate = learning_rate

    def step(
        self,
        step_number: int,
        rows: np.ndarray,
        grad: np.ndarray,
        scratch: list[np.ndarray],
    ) -> None:
        """Update the given rows. Overwrites ``grad`` and the three ``scratch`` buffers of the same shape."""
        (weights, moment1, moment2), (beta1, beta2), row_dtype = (
            scratch,
            _ADAM_BETAS,
            self._state[0].dtype,
        )
        for table, values in zip(self._state, scratch):
            _take_rows(table, rows, values.view(row_dtype).ravel())
        new_moment2 = (1 - beta2) * grad
        new_moment2 *= grad
        new_moment2 += np.multiply(moment2, beta2, out=moment2)
        new_moment1 = np.multiply(grad, 1 - beta1, out=grad)
        new_moment1 += np.multiply(moment1, beta1, out=moment1)
        for table, values in zip(self._state[1:], (new_moment1, new_moment2)):
            table.put(rows, values.astype(weights.dtype, copy=False).view(row_dtype))

        new_moment2 /= 1 - beta2**step_number
        denominator = np.sqrt(new_moment2, out=new_moment2)
        denominator += 1e-6
        new_moment1 *= self._learning_rate / (1 - beta1**step_number)
        weights -= np.divide(new_moment1, denominator, out=new_moment1)
        self._state[0].put(rows, weights.view(row_dtype))


def _iter_training_batches(
    windows_by_seed: Mapping[int, Windows],
) -> Iterator[tuple[int, range, Windows]]:
    """Yield ``(step number, active replicas, shuffled batch)``. Datasets must be sorted by size, descending.

    Full batches are stacked across replicas. Each replica's final partial batch is then yielded separately.
    """
    steps = [
        len(windows.symbols) // _TRAINING_BATCH_SIZE
        for windows in windows_by_seed.values()
    ]
    partial_batches = []
    *columns, paths = next(iter(windows_by_seed.values()))
    stacks = [
        np.empty(
            (steps[0], len(steps), _TRAINING_BATCH_SIZE, column.shape[1]), column.dtype
        )
        for column in columns
    ]
    for replica, (seed, windows) in enumerate(windows_by_seed.items()):
        order = np.random.default_rng(seed).permutation(len(windows.symbols))
        full, remainder = np.split(order, [steps[replica] * _TRAINING_BATCH_SIZE])
        for stack, column in zip(stacks, windows):
            stack[: steps[replica], replica] = column.take(
                full.reshape(-1, _TRAINING_BATCH_SIZE), axis=0
            )
        if len(remainder):
            partial_batches.append(
                (
                    steps[replica] + 1,
                    range(replica, replica + 1),
                    windows.take(remainder),
                )
            )
    for step in range(steps[0]):
        n_active = sum(step < count for count in steps)
        yield step + 1, range(n_active), Windows(
            *(_flatten_to_rows(stack[step, :n_active]) for stack in stacks), paths
        )
    yield from partial_batches


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and inverse indices of non-negative integers. Faster than sorting."""
    values, limit = values.astype(np.intp, copy=False), values.max(initial=0) + 1
    seen = np.zeros(limit, bool)
    index_by_value = np.empty(limit, np.intp)
    seen[values] = True
    (distinct,) = seen.nonzero()
    index_by_value[distinct] = np.arange(len(distinct))
    return distinct, index_by_value.take(values)


def _iter_lookup_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, start + _ROWS_PER_LOOKUP)
        for start in range(0, count, _ROWS_PER_LOOKUP)
    )


def _scatter_add_rows(
    sums: np.ndarray, indices: np.ndarray, get_rows: Callable[[slice], np.ndarray]
) -> np.ndarray:
    """Add one row to ``sums`` at each index. ``get_rows`` returns the rows for a slice of ``indices``."""
    # The cost is per index, so view column pairs as complex numbers to add two columns at once.
    cells = (
        sums
        if sums.shape[1] % 2
        else sums.view(np.promote_types(sums.dtype, np.complex64))
    )
    positions = np.arange(cells.size).reshape(cells.shape)
    for chunk in _iter_lookup_slices(len(indices)):
        np.add.at(
            cells.ravel(),
            positions.take(indices[chunk], axis=0).ravel(),
            get_rows(chunk).view(cells.dtype).ravel(),
        )
    return sums


def _segment_sum(
    get_rows: Callable[[np.ndarray], np.ndarray],
    starts: np.ndarray,
    lengths: np.ndarray,
    out: np.ndarray,
) -> np.ndarray:
    """Sum each short segment of consecutive rows, vectorised across segments one depth at a time."""
    # Sort longest first so the segments that reach a given depth are contiguous. 16-bit keys sort fastest.
    keys = (-lengths).astype(np.int16)
    order = keys.argsort(kind="stable")
    sizes = (
        keys.take(order)
        .searchsorted(-np.arange(max(1, lengths[order[0]]), dtype=keys.dtype))
        .tolist()
    )
    starts = starts.take(order[: sizes[0]])
    by_depth = get_rows(
        np.concatenate([starts[:size] + depth for depth, size in enumerate(sizes)])
    )
    sums = by_depth[: sizes[0]]
    for start, size in zip(accumulate(sizes), sizes[1:]):
        sums[:size] += by_depth[start : start + size]
    out.view(np.uint8).fill(0)
    _as_row_records(out).put(order[: len(sums)], _as_row_records(sums))
    return out


def _add_bias(chunks: np.ndarray, bias: np.ndarray) -> None:
    # Broadcasting a whole chunk is faster than broadcasting one short row.
    chunks += bias.repeat(chunks.shape[-2], axis=-2)


def _matmul_transposed(
    chunks: np.ndarray, matrices: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Compute ``chunks @ matrices.mT``. For full-size chunks, a contiguous copy of the transpose is faster."""
    return np.matmul(
        chunks,
        matrices.mT.copy() if chunks.shape[-2] == _ROWS_PER_MATMUL else matrices.mT,
        out=out,
    )


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left.T @ right`` over all rows of each replica, flattened to one row per replica."""
    return (_flatten_per_replica(left).mT @ _flatten_per_replica(right)).reshape(
        len(left), -1
    )


def _aligned_zeros(*shape: int, dtype: np.dtype) -> np.ndarray:
    """Allocate zeros aligned to a cache line, which makes SIMD instructions up to twice as fast."""
    size = math.prod(shape) * dtype.itemsize
    memory = np.zeros(size + _CACHE_LINE_BYTES, np.uint8)
    return (
        memory[-memory.ctypes.data % _CACHE_LINE_BYTES :][:size]
        .view(dtype)
        .reshape(shape)
    )


def _replicate_table(table: np.ndarray, n_replicas: int) -> np.ndarray:
    rows = _aligned_zeros(len(table), n_replicas, table.shape[1], dtype=table.dtype)
    rows[:] = table[:, None]
    return _flatten_to_rows(rows)


def _size(shapes: Collection[tuple[int, ...]]) -> int:
    return sum(map(math.prod, shapes))


def _split_into_views(
    values: np.ndarray, shapes: Collection[tuple[int, ...]]
) -> list[np.ndarray]:
    """Split the last axis into consecutive views with the given shapes."""
    views = np.split(
        values, np.cumsum([math.prod(shape) for shape in shapes])[:-1], axis=-1
    )
    return [
        view.reshape(*values.shape[:-1], *shape) for view, shape in zip(views, shapes)
    ]


def _flatten_to_rows(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _flatten_per_replica(values: np.ndarray) -> np.ndarray:
    return values.reshape(len(values), -1, values.shape[-1])


def _as_row_records(values: np.ndarray) -> np.ndarray:
    """Return a view with one record per row, so that indexing copies a whole row at once."""
    return values.reshape(-1).view((np.void, values.shape[-1] * values.itemsize))


def _take_rows(table: np.ndarray, rows: np.ndarray, out: np.ndarray) -> np.ndarray:
    # In its default mode, ``take`` writes to a temporary copy of ``out`` first.
    return table.take(rows, axis=0, out=out, mode="clip")


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    # A bounds check is cheaper than clipping, and out-of-range logits are rare.
    if logits.min(initial=0) < -_MAX_LOGIT or logits.max(initial=0) > _MAX_LOGIT:
        np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits)
    return np.exp(logits, out=logits)


def _column_sums(values: np.ndarray) -> np.ndarray:
    """Sum the rows of each replica. A matmul with two rows of ones is fast and, unlike one row, sums in order."""
    rows = _flatten_per_replica(values)
    return (np.ones((2, rows.shape[1]), rows.dtype) @ rows)[:, 0]


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis, keeping the dimension. For short rows a matmul is several times faster than ``sum``."""
    return (_flatten_to_rows(values) @ np.ones(values.shape[-1], values.dtype)).reshape(
        *values.shape[:-1], 1
    )
