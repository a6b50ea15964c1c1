"""A NumPy bidirectional GRU with attention pooling, including backpropagation.

See Cho et al., "Learning phrase representations using RNN encoder-decoder" (2014), and Yang et al.,
"Hierarchical attention networks for document classification" (2016).

Both directions run in the same array operations. Axes are gate (update, reset, candidate),
direction (forward, backward), window and hidden unit, in that order wherever they occur.
"""

import numpy as np

from tillhouse.llm.training import sigmoid, sum_gradients_by_row

Weights = dict[str, np.ndarray]


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    weights = {
        "input": rng.normal(0, input_size**-0.5, (3, 2, input_size, hidden_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (3, 2, hidden_size, hidden_size)
        ),
        "bias": np.zeros((3, 2, 1, hidden_size)),
        # Projects each hidden state to a logit and an attention score.
        "heads": rng.normal(0, hidden_size**-0.5, (2, hidden_size, 2)),
        "offset": np.zeros(1),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


class RecurrentNetwork:
    """A bidirectional GRU over a table of token `embeddings`.

    Input windows are passed as `tokens[step, window]`, which holds row indices into that table.
    """

    def __init__(self, weights: Weights, embeddings: np.ndarray):
        self._weights, self._vectors = weights, embeddings
        # Precompute each distinct token's gate inputs, with the two directions concatenated.
        projected = embeddings @ weights["input"] + weights["bias"]
        self._projected = projected.reshape(3, -1, projected.shape[-1])

    def logits(self, tokens: np.ndarray) -> np.ndarray:
        step_logits, attention = self._run(tokens)
        return (step_logits * attention).sum(axis=0) + self._weights["offset"]

    def gradients(
        self, tokens: np.ndarray, labels: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the weight and embedding gradients of the mean logistic loss over the windows."""
        weights, cache = self._weights, []
        step_logits, attention = self._run(tokens, cache)
        pooled = (step_logits * attention).sum(axis=0)
        errors = (sigmoid(pooled + weights["offset"]) - labels).astype(
            pooled.dtype
        ) / len(labels)
        d_heads = (
            np.stack([attention, attention * (step_logits - pooled)], axis=2)
            * errors[:, None]
        )
        d_heads = np.stack([d_heads, d_heads[::-1]], axis=1)

        grads = {name: np.zeros_like(value) for name, value in weights.items()}
        grads["offset"] += errors.sum()
        d_state, d_inputs = 0, []
        for step in reversed(range(len(tokens))):
            prev_state, (update, reset), hidden_proj, candidate, state = cache[step]
            grads["heads"] += state.mT @ d_heads[step]
            d_state = d_state + d_heads[step] @ weights["heads"].mT
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_inputs.append(np.stack([d_update, d_reset, d_candidate]))
            d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset])
            grads["recurrent"] += prev_state.mT @ d_hidden_proj
            d_state = d_state * (1 - update) + (
                d_hidden_proj @ weights["recurrent"].mT
            ).sum(axis=0)

        d_input = np.concatenate(d_inputs[::-1], axis=2)
        token_ids = np.stack([tokens.ravel(), tokens[::-1].ravel()])
        grads["input"] = self._vectors[token_ids].mT @ d_input
        grads["bias"] = d_input.sum(axis=2, keepdims=True)
        d_embedded_tokens = (d_input @ weights["input"].mT).sum(axis=0)
        rows, row_grads = sum_gradients_by_row(
            token_ids.ravel(), d_embedded_tokens.reshape(token_ids.size, -1)
        )
        d_embeddings = np.zeros_like(self._vectors)
        d_embeddings[rows] = row_grads
        return grads, d_embeddings

    def _run(
        self, tokens: np.ndarray, cache: list | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass and return each step's logit and attention weight.

        If `cache` is given, the activations needed for backpropagation are appended to it.
        """
        weights = self._weights
        bidirectional_tokens = np.stack(
            [tokens, tokens[::-1] + len(self._vectors)], axis=1
        )
        state = np.zeros(
            (2, tokens.shape[1], self._projected.shape[-1]), self._projected.dtype
        )
        head_outputs = []
        for step_tokens in bidirectional_tokens:
            input_proj = self._projected.take(step_tokens, axis=1)
            hidden_proj = state @ weights["recurrent"]
            gates = sigmoid(input_proj[:2] + hidden_proj[:2])
            candidate = np.tanh(input_proj[2] + gates[1] * hidden_proj[2])
            prev_state = state
            state = state + gates[0] * (candidate - state)
            head_outputs.append(state @ weights["heads"])
            if cache is not None:
                cache.append((prev_state, gates, hidden_proj[2], candidate, state))
        stacked = np.stack(head_outputs)
        step_logits, attention_scores = np.moveaxis(
            stacked[:, 0] + stacked[::-1, 1], 2, 0
        )
        attention = np.exp(attention_scores - attention_scores.max(axis=0))
        return step_logits, attention / attention.sum(axis=0)
