"""The main pipeline: bronze (raw), silver (cleaned), gold (joined), and the two data models."""
