"""Machine learning models and heuristic scores, evaluated by accuracy."""
