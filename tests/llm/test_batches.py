"""Test that the helpers that limit Python worker memory restore the worker's state."""

import pyarrow as pa
import pytest

from wardwatch.llm.batches import system_allocator


def test_arrays_remain_valid_after_system_allocator_exits():
    original_backend = pa.default_memory_pool().backend_name
    with system_allocator():
        assert pa.default_memory_pool().backend_name == "system"
        numbers = pa.array(range(1000))
    assert pa.default_memory_pool().backend_name == original_backend
    assert numbers.to_pylist() == list(range(1000))


def test_allocator_is_restored_on_exception():
    original_backend = pa.default_memory_pool().backend_name
    with pytest.raises(KeyError), system_allocator():
        raise KeyError
    assert pa.default_memory_pool().backend_name == original_backend
