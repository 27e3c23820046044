"""Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

from collections import Counter, defaultdict


class KneserNey:
    def __init__(self, ngrams, order, vocab_size):
        """Fit the model on ``ngrams``, which holds one tuple per occurrence of a highest-order n-gram."""
        self.n_symbols = vocab_size
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngrams)
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            self.discounts[length] = self.estimate(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)
        self.masses = {
            context: (
                sum(next_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(c, 3)]
                    for c in next_counts.values()
                ),
            )
            for context, next_counts in self.following.items()
        }

    @staticmethod
    def estimate(n):
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def probability(self, ngram):
        if not ngram:
            return 1 / self.n_symbols
        if ngram[:-1] not in self.masses:
            return self.probability(ngram[1:])
        (total, backoff_mass), count = self.masses[ngram[:-1]], self.following[
            ngram[:-1]
        ].get(ngram[-1], 0)
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + backoff_mass * self.probability(ngram[1:])
        ) / total


def padded_ngrams(symbols, order, padding):
    padded = [padding] * (order - 1) + list(symbols)
    return [tuple(padded[start : start + order]) for start in range(len(symbols))]
