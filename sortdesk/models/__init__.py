"""Text encoders, model weights and distributed training routines."""
