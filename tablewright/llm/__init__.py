"""Jobs that turn raw text, web pages and embeddings into training data."""
