"""Treatment effect estimates by race and predicted risk, and their underlying models."""
