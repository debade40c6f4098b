"""Pure Python reference implementation of connected components."""


def reference_connected_components(vertices, edges) -> set[frozenset]:
    component_by_vertex = {vertex: frozenset([vertex]) for vertex in vertices}
    for src, dst in edges:
        if component_by_vertex[src] is not component_by_vertex[dst]:
            merged = component_by_vertex[src] | component_by_vertex[dst]
            component_by_vertex.update(dict.fromkeys(merged, merged))
    return set(component_by_vertex.values())
