import numpy as np

from stormlake.llm.simhash_dedup import plan_search


def test_the_plan_does_not_depend_on_the_order_of_the_sample():
    rng = np.random.default_rng(1)
    sample = rng.integers(0, 1 << 62, 4000)
    sample[:1000] &= (1 << 30) - 1  # a quarter of the values is small, and so comes first when sorted

    def shape(values):
        return sorted((len(bits), threshold) for bits, threshold in plan_search(values, 1_000_000))

    assert shape(np.sort(sample)) == shape(rng.permutation(sample))
