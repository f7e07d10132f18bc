"""Order, customer and catalogue marts for a chain of stores."""
