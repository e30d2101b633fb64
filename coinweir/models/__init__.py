"""Models trained on the collected feeds. Each model is persisted, and training is deterministic."""
