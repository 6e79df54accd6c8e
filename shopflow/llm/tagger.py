"""A bidirectional LSTM over characters with CRF transitions, in numpy.

Arrays are laid out as (character, window, feature), so that one step of the
network handles all windows at once.
"""

import numpy as np

WINDOW, HOP = 64, 32
HIDDEN = 16
#: Characters of their own; letters, digits and all others are one sort each.
OWN = " @.-_+()/:,;%'\n"
SORTS = len(OWN) + 5
PASSES, BATCH, RATE = 12, 64, 0.02
MOST_STEPS = 400
BLOCKED = -1e4


def sorts(text: str) -> np.ndarray:
    """The sort of each character: other, lower case, capital, digit, further letters, or one of ``OWN``."""
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    table = np.zeros(128, np.int64)
    table[97:123], table[65:91], table[48:58] = 1, 2, 3
    for i, c in enumerate(OWN):
        table[ord(c)] = 5 + i
    return np.where(code < 128, table[np.minimum(code, 127)], 4)


def _sigmoid(x):
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _normal(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return (most + np.log(np.exp(x - most).sum(axis=axis, keepdims=True))).squeeze(axis)


class Tagger:
    """Tags characters 0 (nothing), 2k+1 (a span of kind k begins) or 2k+2 (it goes on)."""

    def __init__(self, kinds: int):
        draw = np.random.default_rng(3)
        self.tags = 2 * kinds + 1
        shape = {"x0": (SORTS, 4 * HIDDEN), "h0": (HIDDEN, 4 * HIDDEN), "x1": (SORTS, 4 * HIDDEN), "h1": (HIDDEN, 4 * HIDDEN), "out": (2 * HIDDEN, self.tags)}
        self.p = {k: draw.normal(0, 0.3, s) for k, s in shape.items()} | {"bias": np.zeros(self.tags), "turn": np.zeros((self.tags, self.tags))}
        self.allowed = np.ones((self.tags, self.tags), bool)
        for k in range(kinds):  # a span goes on only from its own kind
            self.allowed[:, 2 * k + 2] = False
            self.allowed[[2 * k + 1, 2 * k + 2], 2 * k + 2] = True

    def _turns(self) -> np.ndarray:
        return np.where(self.allowed, self.p["turn"], BLOCKED)

    def _run(self, x: np.ndarray, way: int) -> tuple[np.ndarray, list]:
        """Hidden states in one direction, and what the way back needs."""
        from_x, from_h = self.p[f"x{way}"], self.p[f"h{way}"]
        h = c = np.zeros((x.shape[1], HIDDEN))
        states, kept = np.zeros((*x.shape, HIDDEN)), []
        for t in range(len(x))[:: 1 - 2 * way]:
            gates = from_x[x[t]] + h @ from_h
            i, f, o = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, axis=1)
            g = np.tanh(gates[:, 3 * HIDDEN :])
            new = f * c + i * g
            kept.append((t, h, c, i, f, o, g, np.tanh(new)))
            h, c = o * kept[-1][-1], new
            states[t] = h
        return states, kept

    def emissions(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate([self._run(x, way)[0] for way in (0, 1)], axis=2) @ self.p["out"] + self.p["bias"]

    def _slopes(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of the tags ``y``."""
        runs = [self._run(x, way) for way in (0, 1)]
        states = np.concatenate([r[0] for r in runs], axis=2)
        scores, turns = states @ self.p["out"] + self.p["bias"], self._turns()
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, len(x)):
            ahead[t] = _normal(ahead[t - 1][:, :, None] + turns, 1) + scores[t]
        for t in range(len(x) - 1)[::-1]:
            back[t] = _normal(turns + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        total = _normal(ahead[-1], 1)
        slope = np.exp(ahead + back - total[:, None])
        slope[np.arange(len(x))[:, None], np.arange(x.shape[1]), y] -= 1
        slope /= x.shape[1]
        pairs = np.exp(ahead[:-1, :, :, None] + turns + (scores + back)[1:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (y[:-1], y[1:]), 1)
        found = {"turn": np.where(self.allowed, pairs / x.shape[1], 0), "bias": slope.sum(axis=(0, 1)),
                 "out": np.einsum("tbh,tbk->hk", states, slope)}
        from_states = slope @ self.p["out"].T
        for way, (_, kept) in enumerate(runs):
            from_h = self.p[f"h{way}"]
            to_x, to_h = np.zeros_like(self.p[f"x{way}"]), np.zeros_like(from_h)
            dh = dc = np.zeros((x.shape[1], HIDDEN))
            for t, h, c, i, f, o, g, squashed in reversed(kept):
                dh = dh + from_states[t][:, way * HIDDEN : (way + 1) * HIDDEN]
                dc = dc + dh * o * (1 - squashed**2)
                gates = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1)
                np.add.at(to_x, x[t], gates)
                to_h += h.T @ gates
                dh, dc = gates @ from_h.T, dc * f
            found |= {f"x{way}": to_x, f"h{way}": to_h}
        return found

    def learn(self, x: np.ndarray, y: np.ndarray) -> None:
        """Fits windows of sorts ``x`` to tags ``y``, both (character, window), by Adam steps."""
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        draw, step = np.random.default_rng(4), 0
        steps = min(MOST_STEPS, PASSES * -(-x.shape[1] // BATCH) + 100) if x.size else 0
        while step < steps:
            order = draw.permutation(x.shape[1])
            for i in range(0, len(order), BATCH):
                step += 1
                own = order[i : i + BATCH]
                rate = RATE * (1 - step / (steps + BATCH)) if step < steps else 0.0
                for k, slope in self._slopes(x[:, own], y[:, own]).items():
                    first[k] += 0.1 * (slope - first[k])
                    second[k] += 0.01 * (slope**2 - second[k])
                    self.p[k] -= rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                if step >= steps:
                    return

    def tag(self, texts: list[np.ndarray]) -> list[np.ndarray]:
        """The best tags for each text, given as sorts.

        Overlapping windows score all characters; a character's scores are
        averaged with most weight on windows that have it in their middle, and
        one path is sought through the whole text.
        """
        owner, start = [], []
        for k, text in enumerate(texts):
            begins = range(0, max(1, len(text) - WINDOW + HOP), HOP)
            owner += [k] * len(begins)
            start += begins
        sums = [np.zeros((len(text) + WINDOW + HOP, self.tags)) for text in texts]
        weights = [np.zeros(len(s)) for s in sums]
        trust = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(float)
        for i in range(0, len(owner), 1024):
            part = range(i, min(i + 1024, len(owner)))
            x = np.zeros((WINDOW, len(part)), np.int64)
            for j, n in enumerate(part):
                own = texts[owner[n]][start[n] : start[n] + WINDOW]
                x[: len(own), j] = own
            scores = self.emissions(x)
            for j, n in enumerate(part):
                sums[owner[n]][start[n] : start[n] + WINDOW] += scores[:, j] * trust[:, None]
                weights[owner[n]][start[n] : start[n] + WINDOW] += trust
        return [self._best_path(s[: len(t)] / w[: len(t), None]) for s, w, t in zip(sums, weights, texts, strict=True)]

    def _best_path(self, scores: np.ndarray) -> np.ndarray:
        turns, came, best = self._turns(), np.zeros(scores.shape, np.int64), scores[0].copy()
        best[2::2] += BLOCKED
        for t in range(1, len(scores)):
            ways = best[:, None] + turns
            came[t] = ways.argmax(axis=0)
            best = ways.max(axis=0) + scores[t]
        path = np.zeros(len(scores), np.int64)
        path[-1] = best.argmax()
        for t in range(len(scores) - 1, 0, -1):
            path[t - 1] = came[t, path[t]]
        return path
