"""DataFrame operators: corpus preparation, tokens, keyness, collocation,
concordance, similarity, topics, posts and lexicon scores."""
