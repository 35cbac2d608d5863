"""The pipeline from raw exports to a saved model, in four stages that share only persisted outputs."""
