"""Models trained on silver tables: ratings, recommendations, churn, segments, session volume and account sharing."""
