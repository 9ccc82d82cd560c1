"""Individual pipeline steps, for tracing an incorrect value to the step that produced it."""
