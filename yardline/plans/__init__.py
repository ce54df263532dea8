"""The data products, as DataFrame-to-DataFrame functions, with equivalent SQL where SQL can state them."""
