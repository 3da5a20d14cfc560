from ratehouse.cli import main

main()
