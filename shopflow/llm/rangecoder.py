"""Lossless coding of token ids: adaptive predictions drive a range coder.

Ids are cut into blocks, each coded from a fresh state.  All blocks of a call
advance together, one id at a time, so that numpy does each step for all of
them at once.

For every id the model looks up which id followed the last two ids before
(order 2) and the last one (order 1).  One symbol tells whether either guess is
right, or else how many bits the id has, whose lower bits follow evenly.  The
symbol's odds are mixed from the block's own counts (order 0) and from counts
under the present trust in the two guesses.

Decoding learns the guesses step by step.  Encoding knows all ids beforehand
and finds the same guesses for whole blocks by sorting.
"""

import numpy as np

BLOCK = 2048
SLOTS = 1024
ID_BITS = 18
#: Ids under 2**8 share a symbol; above, there is one for each number of bits.
SMALL_BITS = 8
SYMBOLS = 2 + ID_BITS - SMALL_BITS + 1
TRUST_BITS = 2
TRUST = 1 << TRUST_BITS
#: Blocks whose guesses are found together: few enough for the processor's cache.
SORTED_BLOCKS = 64
LOW_HALF = np.uint64(0xFFFFFFFF)
HALF = np.uint64(32)
NONE, ONE = np.uint64(0), np.uint64(1)
#: By symbol: how many lower bits follow it, and the least id that it stands for.
FREE_BITS = np.array([0, 0, SMALL_BITS, *range(SMALL_BITS, ID_BITS)], np.uint64)
LEAST = np.array([0, 0, 0, *(1 << b for b in range(SMALL_BITS, ID_BITS))], np.int64)
#: Counts are kept as sums, before each symbol and after the last, in rows of 16 numbers that are moved as one item.
WIDTH = 16
ROW = np.dtype(f"V{2 * WIDTH}")
#: By symbol: what coding it adds to the order-0 and to the trust counts; a block's sum stays under 2**16.
GAIN = [gain * (np.arange(WIDTH) > np.arange(SYMBOLS)[:, None]).astype(np.uint16) for gain in (4, 24)]
#: The new trust in a guess that was right, by the old one; last, in a new guess.
GROWN = np.array([*range(1, TRUST), TRUST - 1, 0], np.uint32)


def _slots(one, two):
    """Where the guesses of order 1 and 2 are kept, by the last id and the one before."""
    mixed = one * 40503
    return mixed >> 3 & SLOTS - 1, (mixed ^ two * 60493) >> 3 & SLOTS - 1


def _trust(first, second):
    return (second & TRUST - 1) << TRUST_BITS | first & TRUST - 1


class _Odds:
    """The counts of symbols, for each block."""

    def __init__(self, lanes: int):
        even = np.minimum(np.arange(WIDTH), SYMBOLS).astype(np.uint16)
        self.at, self.rows = np.arange(lanes) * WIDTH, np.arange(lanes) * TRUST * TRUST
        self.own = np.tile(even, (lanes, 1))
        self.under = np.tile(even, lanes * TRUST * TRUST).view(ROW)

    def total(self, trust):
        """The sum of all counts under the present trust in the guesses."""
        self.row = self.rows + trust
        self.held = self.under.take(self.row)
        self.upto = self.own + self.held.view(np.uint16).reshape(self.own.shape)
        return self.upto[:, SYMBOLS].astype(np.uint64)

    def symbol(self, value):
        """The symbols whose counts hold a value."""
        passed = np.bitwise_count((self.upto <= value.astype(np.uint16)[:, None]).view(np.uint64))
        # Damaged data may lead past the last symbol.
        return np.clip((passed[:, 0] + passed[:, 1]).astype(np.int64) - 1, 0, SYMBOLS - 1)

    def learn(self, symbol):
        """Adds the symbols to the counts and tells the counts until now: before them and their own."""
        upto, at = self.upto.reshape(-1), self.at + symbol
        below = upto.take(at)
        width = upto.take(at + 1) - below
        self.own += GAIN[0].take(symbol, axis=0)
        counts = self.held.view(np.uint16).reshape(self.own.shape)
        counts += GAIN[1].take(symbol, axis=0)
        self.under[self.row] = self.held
        return below.astype(np.uint64), width.astype(np.uint64)


def _settle(low, span):
    """Lanes whose upper half is settled, or whose span is cut so that it is."""
    done = (low ^ (low + span)) <= LOW_HALF
    short = np.flatnonzero((span <= LOW_HALF) & ~done)
    if len(short):
        span[short] = (NONE - low[short]) & LOW_HALF
        done[short] = True
    return np.flatnonzero(done)


def _guesses(ids, slots):
    """For each id of some blocks, what its slot holds by then.

    That is the last id there, times TRUST, plus how often in a row it came.
    """
    order = np.argsort(slots.astype(np.uint16), axis=1, kind="stable")
    order += np.arange(0, ids.size, ids.shape[1])[:, None]
    order, slots, came = order.reshape(-1), slots.take(order), ids.take(order)
    follows = np.zeros(ids.shape, bool)
    np.equal(slots[:, 1:], slots[:, :-1], out=follows[:, 1:])

    def before(values):
        """The values one step earlier in the same slot, 0 at first."""
        earlier = np.zeros_like(values)
        earlier[:, 1:] = values[:, :-1]
        return earlier * follows

    again = came == before(came)
    trust, run = again.astype(np.uint32), again
    for _ in range(TRUST - 2):
        run = again & before(run)
        trust += run
    found = np.empty(ids.size, np.uint32)
    found[order] = before(came << TRUST_BITS | trust).reshape(-1)
    return found.reshape(ids.shape)


def _symbols(ids):
    """The symbol of each id of some blocks, and the trust in the guesses before it."""
    one, two = np.zeros_like(ids), np.zeros_like(ids)
    one[:, 1:], two[:, 2:] = ids[:, :-1], ids[:, :-2]
    first, second = (_guesses(ids, slots) for slots in _slots(one, two))
    bits = np.maximum(np.frexp(ids.astype(np.float32))[1], SMALL_BITS)
    symbols = np.where(first >> TRUST_BITS == ids, 1, bits + 2 - SMALL_BITS)
    return np.where(second >> TRUST_BITS == ids, 0, symbols), _trust(first, second)


def encode(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The coded blocks one after the other, and the bytes of each block."""
    if not len(ids):
        return b"", np.zeros(0, np.int64)
    if ids.max() >> ID_BITS:
        raise ValueError(f"ids must be under {1 << ID_BITS}")
    lanes, steps = -(-len(ids) // BLOCK), min(BLOCK, len(ids))
    table = np.zeros((lanes, steps), np.uint32)
    table.reshape(-1)[: len(ids)] = ids
    symbols, trusts = np.empty((2, steps, lanes), np.uint8)
    for a in range(0, lanes, SORTED_BLOCKS):
        found = _symbols(table[a : a + SORTED_BLOCKS])
        symbols[:, a : a + SORTED_BLOCKS], trusts[:, a : a + SORTED_BLOCKS] = (f.T for f in found)
    odds, owners, words = _Odds(lanes), [], []
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    for now, symbol, trust in zip(np.ascontiguousarray(table.T), symbols, trusts, strict=True):
        symbol = symbol.astype(np.int64)
        unit = span // odds.total(trust)
        below, width = odds.learn(symbol)
        low += unit * below
        free = FREE_BITS.take(symbol)
        span = unit * width >> free
        low += span * (now & ((ONE << free) - ONE))
        if len(done := _settle(low, span)):
            owners.append(done)
            words.append((low[done] >> HALF).astype("<u4"))
            low[done] <<= HALF
            span[done] <<= HALF
    owners = np.concatenate([*owners, np.arange(lanes), np.arange(lanes)]).astype(np.min_scalar_type(lanes))
    words = np.concatenate([*words, (low >> HALF).astype("<u4"), (low & LOW_HALF).astype("<u4")])
    return words[np.argsort(owners, kind="stable")].tobytes(), np.bincount(owners) * 4


def decode(data: bytes, sizes: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ids that ``encode`` made ``data`` and ``sizes`` from."""
    if not count:
        return np.zeros(0, np.uint32)
    lanes, steps = len(sizes), min(BLOCK, count)
    words = np.concatenate([np.frombuffer(data, "<u4"), np.zeros(2, "<u4")])
    at = (np.cumsum(sizes) - sizes) // 4
    odds, table = _Odds(lanes), np.zeros((steps, lanes), np.uint32)
    starts, seen = np.arange(lanes) * SLOTS, [np.zeros(lanes * SLOTS, np.uint32) for _ in range(2)]
    one = two = np.zeros(lanes, np.int64)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    code = words[at].astype(np.uint64) << HALF | words[at + 1]
    at = at + 2
    for step in range(steps):
        slots = [starts + slot for slot in _slots(one, two)]
        first, second = found = [held.take(slot) for held, slot in zip(seen, slots, strict=True)]
        unit = span // odds.total(_trust(first, second))
        symbol = odds.symbol((code - low) // unit)
        below, width = odds.learn(symbol)
        low += unit * below
        span = unit * width >> FREE_BITS.take(symbol)
        rest = (code - low) // span
        low += span * rest
        now = rest.view(np.int64) + LEAST.take(symbol)
        np.copyto(now, second >> TRUST_BITS, where=symbol == 0)
        np.copyto(now, first >> TRUST_BITS, where=symbol == 1)
        table[step] = now
        fresh = table[step] << TRUST_BITS
        for held, slot, guess in zip(seen, slots, found, strict=True):
            held[slot] = fresh + GROWN.take(np.minimum(guess - fresh, TRUST))
        one, two = now, one
        if len(done := _settle(low, span)):
            low[done] <<= HALF
            span[done] <<= HALF
            code[done] = code[done] << HALF | words.take(at[done], mode="clip")
            at[done] += 1
    return np.ascontiguousarray(table.T).reshape(-1)[:count]
