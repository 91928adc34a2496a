"""Text analysis jobs for comments: cleaning, sentiment, novelty, discourse, topics and clustering."""
