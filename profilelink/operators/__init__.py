"""DataFrame operators: triples, profiles, features, similarity joins, graphs, clusters, evaluation."""
