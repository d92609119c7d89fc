"""Models trained on bars and their indicators."""
