from pitledger.cli import main

main()
